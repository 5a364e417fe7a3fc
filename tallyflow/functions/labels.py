"""Cleaning of master data labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyflow.schemas import UNKNOWN

# Placeholders that ERP users enter for missing values, in lowercase.
PLACEHOLDERS = ("", "na", "n/a", "nav", "non affecter", "non affecté")


def coalesce_unknown(label: Column | str) -> Column:
    """Replace a null label with UNKNOWN."""
    return F.coalesce(label, F.lit(UNKNOWN))


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase text so comparisons ignore case and surrounding spaces."""
    return F.lower(F.trim(text))


def clean_label(label: Column) -> Column:
    """Replace null and placeholder labels with UNKNOWN, leaving other labels unchanged."""
    return coalesce_unknown(F.when(~normalize_text(label).isin(*PLACEHOLDERS), label))
