"""Clinical preset: item codes, measure names and plausible ranges.

The operators are domain-neutral (entity, anchor time, coded event); this module binds them
to ICU tables. Every value here is configuration and may be replaced by the caller.
"""

# Window lengths in hours: observation from ICU entry, gap, then prediction horizon.
OBS_HOURS = 24
GAP_HOURS = 2
HORIZON_HOURS = 24

# Minimum ICU stay length in days for the cohort.
MIN_LOS_DAYS = 1.0

# Bedside vital items (chart events): item id -> measure name.
# Fahrenheit temperature is converted and merged into temp_c.
VITAL_ITEMS = {
    220045: "hr",
    220052: "map",
    220179: "sbp",
    220277: "spo2",
    220210: "rr",
    223762: "temp_c",
    678: "temp_f",
    220739: "gcs_eye",
    223901: "gcs_motor",
    223900: "gcs_verb",
    223835: "fio2",
    220339: "peep",
}

# Plausible ranges (low, high) per vital; values outside are clamped, never dropped.
CLIP_RANGES = {
    "hr": (0.0, 300.0),
    "map": (0.0, 300.0),
    "sbp": (0.0, 400.0),
    "spo2": (0.0, 100.0),
    "rr": (0.0, 60.0),
    "temp_c": (25.0, 45.0),
    "temp_f": (77.0, 113.0),
    "gcs_eye": (1.0, 4.0),
    "gcs_motor": (1.0, 6.0),
    "gcs_verb": (1.0, 5.0),
    "fio2": (0.21, 1.0),
    "peep": (0.0, 35.0),
}

# Vital measures after the Fahrenheit merge, in alphabetical order (the column order).
VITALS = sorted({n for n in VITAL_ITEMS.values() if n != "temp_f"})

# Per-vital statistics, in alphabetical order (the column order).
VITAL_STATS = ["delta", "first", "last", "max", "mean", "min", "n_obs", "std"]

# Hospital lab items: item id -> lab name, in output order.
LAB_ITEMS = {
    50813: "lactate",
    50912: "creatinine",
    51006: "bun",
    51301: "wbc",
    51222: "hemoglobin",
    51265: "platelets",
    50983: "sodium",
    50971: "potassium",
    50882: "bicarbonate",
    50885: "bilirubin",
    51002: "troponin",
    51237: "inr",
    50820: "ph",
    50821: "pao2",
    50818: "paco2",
    50931: "glucose",
}

# Vasopressor infusion items: norepinephrine, epinephrine, dopamine, vasopressin,
# phenylephrine, dobutamine.
VASOPRESSOR_ITEMS = [221906, 221289, 221662, 222315, 221749, 221653]

# Urine output items.
URINE_ITEMS = [226559, 226560, 226561, 226584, 226563, 226564]

# Procedure items: invasive ventilation; hemodialysis and CRRT.
INTUBATION_ITEMS = [225792]
DIALYSIS_ITEMS = [225441, 225805]

# Fluid input unit counted in the input total (exact, case-sensitive).
FLUID_UNIT = "mL"

# Oliguria: urine rate below this many mL per hour.
OLIGURIA_RATE = 35.0

# Care units with a one-hot flag: column name -> first_careunit value (exact match).
CARE_UNITS = {
    "unit_micu": "MICU",
    "unit_sicu": "SICU",
    "unit_ccu": "CCU",
    "unit_cvicu": "CVICU",
    "unit_nicu": "NICU",
    "unit_tsicu": "TSICU",
    "unit_micu_sicu": "MICU/SICU",
}

# Admission types flagged as emergencies (case-insensitive substring).
EMERGENCY_PATTERN = "(?i)(EMERGENCY|URGENT)"

# Risk tiers of the serving layer: HIGH at or above HIGH_CUT, MEDIUM at or above MEDIUM_CUT.
HIGH_CUT = 0.20
MEDIUM_CUT = 0.10

# Serving threshold used by the threshold metrics.
SERVING_THRESHOLD = 0.20

# Skewed stay features that get a log1p transform.
SKEWED_FEATURES = ["pre_icu_hours", "los_days", "vaso_max_rate"]
