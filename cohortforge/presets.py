"""Study presets: code sets, item ids, comorbidity weights and model grids.

Every operator takes these as parameters; the values here are the defaults of
the 28-day mortality study of immunocompromised ICU patients.
"""

from __future__ import annotations

from collections import OrderedDict


def code_range(letter: str, first: int, last: int, width: int = 2) -> list[str]:
    """Three-character prefixes ``letter + number`` for an inclusive range."""
    return [f"{letter}{n:0{width}d}" for n in range(first, last + 1)]


def digit_range(first: int, last: int) -> list[str]:
    """Three-digit ICD-9 prefixes for an inclusive range, leading zeros kept."""
    return [f"{n:03d}" for n in range(first, last + 1)]


# Immunocompromising ICD-10 prefix groups (101 prefixes). Ranges are inclusive;
# the gaps (C27-C29, C35-C36, C42, C59, C87, C89) are part of the definition.
IMMUNO_CODE_GROUPS: "OrderedDict[str, list[str]]" = OrderedDict(
    [
        (
            "cancer",
            code_range("C", 0, 26)
            + code_range("C", 30, 34)
            + code_range("C", 37, 41)
            + code_range("C", 43, 58)
            + code_range("C", 60, 86)
            + ["C88"]
            + code_range("C", 90, 97),
        ),
        ("hiv", code_range("B", 20, 24)),
        ("transplant", ["Z94", "T86"]),
        ("immunodeficiency", code_range("D", 80, 84)),
    ]
)

# Adult age and minimum ICU stay (days) for the study cohort.
MIN_AGE = 18
MIN_LOS_DAYS = 0.25

# Bedside vital-sign concepts and their chartevents item ids, in output order.
VITAL_ITEMS: "OrderedDict[str, list[int]]" = OrderedDict(
    [
        ("heart_rate", [220045]),
        ("resp_rate", [220210, 224690]),
        ("sbp", [220050, 220179]),
        ("dbp", [220051, 220180]),
        ("map", [220052, 220181, 225312]),
        ("temp", [223761, 223762]),
        ("spo2", [220277]),
    ]
)

# Laboratory concepts and their labevents item ids, in output order.
LAB_ITEMS: "OrderedDict[str, list[int]]" = OrderedDict(
    [
        ("wbc", [51300, 51301]),
        ("hemoglobin", [51222]),
        ("platelet", [51265]),
        ("mch", [51248]),
        ("mchc", [51249]),
        ("mcv", [51250]),
        ("bicarbonate", [50882]),
        ("bun", [51006]),
        ("creatinine", [50912]),
        ("glucose", [50931]),
        ("sodium", [50983]),
        ("potassium", [50971]),
        ("calcium", [50893]),
        ("magnesium", [50960]),
        ("chloride", [50902]),
        ("inr", [51237]),
        ("pt", [51274]),
        ("ptt", [51275]),
        ("phosphate", [50970]),
    ]
)

# Urine output items of outputevents (older item ids).
URINE_ITEMS: list[int] = [
    40055, 43175, 40069, 40094, 40715, 40473, 40085,
    40057, 40056, 40405, 40428, 40086, 40096, 40651,
]

# Coma-scale item whose minimum is reported as gcs_min.
GCS_ITEMS: list[int] = [220739]

# Mechanical ventilation procedure items.
VENTILATION_ITEMS: list[int] = [225792, 225794]

# Comorbidity flags: ICD-10 and ICD-9 three-character prefixes, and the weight
# of each flag in the Charlson-style index (nine conditions, no age term).
COMORBIDITY_PREFIXES: "OrderedDict[str, list[str]]" = OrderedDict(
    [
        ("myocardial_infarction", ["I21", "I22", "410"]),
        ("congestive_heart_failure", ["I50", "428"]),
        ("cerebrovascular_disease", code_range("I", 60, 69) + digit_range(430, 438)),
        ("chronic_pulmonary_disease", code_range("J", 40, 47) + digit_range(490, 496)),
        ("renal_disease", ["N18", "N19", "585", "586"]),
        ("mild_liver_disease", ["K70", "K71", "K73", "K74", "571"]),
        ("severe_liver_disease", ["K72", "K76", "572"]),
        ("metastatic_solid_tumor", code_range("C", 77, 80) + digit_range(196, 199)),
        ("aids", code_range("B", 20, 24) + digit_range(42, 44)),
    ]
)

COMORBIDITY_WEIGHTS: "OrderedDict[str, int]" = OrderedDict(
    [
        ("myocardial_infarction", 1),
        ("congestive_heart_failure", 1),
        ("cerebrovascular_disease", 1),
        ("chronic_pulmonary_disease", 1),
        ("renal_disease", 2),
        ("mild_liver_disease", 1),
        ("severe_liver_disease", 3),
        ("metastatic_solid_tumor", 6),
        ("aids", 6),
    ]
)

# Death-within-horizon label of the study, in days from hospital admission.
MORTALITY_HORIZON_DAYS = 28
DEFAULT_HORIZONS = (7, 28, 90)

# Identifier and bookkeeping columns of the feature table that are not features.
NON_FEATURE_COLUMNS = (
    "subject_id", "hadm_id", "stay_id", "first_careunit",
    "last_careunit", "intime", "outtime", "mortality_28day",
)
LABEL_COLUMN = "mortality_28day"

# Preprocessing defaults: drop a feature above this rounded missing percent,
# impute with this many neighbours, hold out this share, use this many folds.
MAX_MISSING_PCT = 20.0
KNN_NEIGHBOURS = 5
TEST_FRACTION = 0.2
N_FOLDS = 5
SEED = 42


def concept_columns(items: "OrderedDict[str, list[int]]") -> list[str]:
    """``<concept>_min, _max, _mean`` column names in preset order."""
    return [f"{c}_{s}" for c in items for s in ("min", "max", "mean")]


def all_immuno_prefixes(groups=IMMUNO_CODE_GROUPS) -> list[str]:
    return [p for ps in groups.values() for p in ps]
