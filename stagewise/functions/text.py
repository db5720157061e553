"""Text expressions: attachment routing, label normalisation, tokens."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stagewise.udf import ship_by_value

ship_by_value(__name__)

# Résumé file types, tested in this order against the whole URL (case-sensitive).
ATTACHMENT_TYPES = (("pdf", ".pdf"), ("docx", ".docx"), ("doc", ".doc"))

# Token pattern: maximal runs of Unicode letters or digits.
TOKEN_SPLIT = r"[^\p{L}\p{N}]+"

_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def attachment_type(url="resume_url") -> Column:
    """'pdf', 'docx' or 'doc' by the first marker found anywhere in the URL."""
    expr = None
    for ext, marker in ATTACHMENT_TYPES:
        cond = _col(url).contains(marker)
        expr = F.when(cond, F.lit(ext)) if expr is None else expr.when(cond, F.lit(ext))
    return expr


def strip_edges(text) -> Column:
    """Surrounding white space (Unicode) removed."""
    return F.regexp_replace(_col(text), _EDGE_SPACE, "")


def strip_lower(text) -> Column:
    """Surrounding white space removed, then lower-cased."""
    return F.lower(strip_edges(text))


@F.pandas_udf(StringType())
def _nfc(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))


def normalise_label(text) -> Column:
    """Label with surrounding white space removed, Unicode NFC, lower-cased.

    Spark has no built-in NFC; apply this after aggregating to distinct labels
    so the Python step only sees the vocabulary.
    """
    return F.lower(_nfc(strip_edges(text)))


def tokens(text) -> Column:
    """Lower-cased maximal letter/digit runs of ``text``, as an array."""
    parts = F.filter(F.split(_col(text), TOKEN_SPLIT), lambda x: F.length(x) > 0)
    return F.transform(parts, F.lower)
