"""CLI entry point for ``python -m foldwright``."""

from foldwright.cli import main

if __name__ == "__main__":
    main()
