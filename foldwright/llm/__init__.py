"""Text preparation for language model training: PII redaction, deduplication, decontamination, scoring and mixing.

Operators read an integer ``doc_id`` column and a ``text`` column and ignore the rest, so input columns cannot collide
with internal ones. Null text is treated as an empty string, and empty input produces empty output. IDs should be
non-null and unique; each operator documents its behavior otherwise. Intermediate tables are written to
``spark.checkpoint.dir``.
"""

from foldwright.llm.decontamination import drop_contaminated, find_contamination
from foldwright.llm.exact_duplicates import (
    DigestIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from foldwright.llm.language_model import score_with_language_model
from foldwright.llm.lexicon import Lexicon, Term
from foldwright.llm.mixing import DomainClassifier, fit_mixture
from foldwright.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from foldwright.llm.personal_data import find_personal_data, redact_personal_data
from foldwright.llm.quality import (
    calibrated_reject_share,
    fit_ranker,
    preferences_from_labels,
    threshold_by_quantile,
)
from foldwright.llm.repeated_passages import remove_repeated_passages
from foldwright.llm.toxicity import ToxicityModel, fit_toxicity
from foldwright.llm.url_templates import PathTemplates, Rule

__all__ = [
    "DigestIndex",
    "DomainClassifier",
    "Lexicon",
    "PathTemplates",
    "Rule",
    "Term",
    "ToxicityModel",
    "calibrated_reject_share",
    "drop_contaminated",
    "drop_exact_duplicates",
    "drop_near_duplicates",
    "find_contamination",
    "find_exact_duplicates",
    "find_near_duplicates",
    "find_personal_data",
    "fit_mixture",
    "fit_ranker",
    "fit_toxicity",
    "preferences_from_labels",
    "redact_personal_data",
    "remove_repeated_passages",
    "score_with_language_model",
    "threshold_by_quantile",
]
