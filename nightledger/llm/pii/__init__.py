"""Detect personally identifiable information (PII) in text using weak supervision.

Strict rules find definite matches, and loose rules propose candidate spans (``spans``). Regex,
gazetteer and context labelers vote on every span (``labelers``). Expectation-maximisation estimates
each labeler's accuracy over the whole corpus, and a span classifier is trained on the resulting
soft labels (``model``). The classifier uses a span's shape, tokens and context to generalise to
spans that no labeler covers. No hand-labelled data is required.
"""

from nightledger.llm.pii.detect import (
    find_personal_data,
    fit_span_model,
    redact_personal_data,
)

__all__ = ["find_personal_data", "fit_span_model", "redact_personal_data"]
