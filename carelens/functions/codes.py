"""Procedure-code intensity and presenting-complaint recoding.

Codes and labels are matched exactly: case, spaces and look-alike characters
all count, so a padded or misspelt code is "other" (-1).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# SNOMED CT procedure codes that mark a high-intensity therapy activity.
HIGH_INTENSITY_CODES = (
    "1127281000000100", "1129471000000105", "842901000000108", "286711000000107",
    "314034001", "449030000", "933221000000107", "1026131000000100", "304891004",
    "228557008", "443730003",
)

# SNOMED CT procedure codes that mark a low-intensity therapy activity.
LOW_INTENSITY_CODES = (
    "748051000000105", "748101000000105", "748041000000107", "748091000000102",
    "748061000000108", "702545008", "1026111000000108", "975131000000104",
)

HIGH, LOW, OTHER = 1, 0, -1


def activity_intensity(code: Column) -> Column:
    """1 for a high-intensity code, 0 for a low-intensity code, -1 otherwise (null too)."""
    return (F.when(code.isin(*HIGH_INTENSITY_CODES), F.lit(HIGH))
            .when(code.isin(*LOW_INTENSITY_CODES), F.lit(LOW))
            .otherwise(F.lit(OTHER)).cast("int"))


# Presenting-complaint labels and the short feature names the modelling table uses.
COMPLAINT_NAMES = {
    "F411 - Generalised Anxiety Disorder": "generalised_anxiety_disorder",
    "Depression": "depression",
    "F431 - Post-traumatic stress disorder": "PTSD",
    "F401 - Social phobias": "social_anxiety",
    "F410 - Panic disorder [episodic paroxysmal anxiety]": "panic_disorder",
    "F42 - Obsessive-compulsive disorder": "OCD",
    "F452 Hypochondriacal Disorders": "health_anxiety_hypochondriasis",
    "F400 - Agoraphobia": "agoraphobia",
    "83482000 Body Dysmorphic Disorder": "body_dysmorphic_disorder",
    "F412 - Mixed anxiety and depressive disorder": "mixed_anxiety_depression",
    "F402 - Specific (isolated) phobias": "specific_phobias",
}

# Labels that carry no usable complaint and map to null, as a missing label does.
MISSING_COMPLAINTS = ("Invalid Data supplied", "Unspecified")

# The detailed label that defers to the broad category.
DEFER_TO_HIGHER = "Other F40-F43 code"


def presenting_complaint(higher: Column, lower: Column) -> Column:
    """The detailed label, or the broad one when the detailed label is null or non-specific."""
    return F.when(lower.isNull() | (lower == F.lit(DEFER_TO_HIGHER)), higher).otherwise(lower)


def recode_complaint(complaint: Column) -> Column:
    """Short feature name of a presenting complaint; null when missing, ``other`` when unlisted."""
    expr = F.when(complaint.isNull() | complaint.isin(*MISSING_COMPLAINTS), F.lit(None).cast("string"))
    for label, name in COMPLAINT_NAMES.items():
        expr = expr.when(complaint == F.lit(label), F.lit(name))
    return expr.otherwise(F.lit("other"))
