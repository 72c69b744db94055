"""Domain constants for cardiovascular screening: columns, plausible ranges, labels and defaults."""

SEED = 42

# Default threshold for scores supplied without one. Patients at or above it are flagged.
DECISION_THRESHOLD = 0.381

# Minimum sensitivity (recall) a screening threshold must achieve.
MIN_SENSITIVITY = 0.80

# Clinical columns of a raw exam record, using the clinics' source column names.
EXAM_COLUMNS = (
    "age",
    "gender",
    "height",
    "weight",
    "ap_hi",
    "ap_lo",
    "cholesterol",
    "gluc",
    "smoke",
    "alco",
    "active",
    "cardio",
)

DAYS_PER_YEAR = 365.25

# Inclusive plausible range of each measure, in years, cm, kg and mmHg.
CLINICAL_RANGES = {
    "age_years": (30.0, 100.0),
    "height": (130.0, 230.0),
    "weight": (40.0, 300.0),
    "systolic_bp": (70.0, 250.0),
    "diastolic_bp": (40.0, 150.0),
}
MEASURES = tuple(CLINICAL_RANGES)
PRESSURES = ("systolic_bp", "diastolic_bp")

# Labels for each categorical column. A label's index is its encoded value in the model.
STANDARD_LABELS = {
    "sex": ("Female", "Male"),
    "cholesterol_level": ("Normal", "Borderline High", "High"),
    "glucose_level": ("Normal", "Prediabetes", "Diabetes"),
    "smoking_status": ("Non-Smoker", "Smoker"),
    "alcohol_intake": ("No/Rarely", "Yes/Regularly"),
    "physical_activity": ("Inactive/Low", "Active"),
    "target": ("No Disease", "Disease"),
}
LABEL_COLUMNS = tuple(STANDARD_LABELS)

# Source column and raw codes for each label column, with codes in STANDARD_LABELS order.
EXAM_CODES = {
    "sex": ("gender", (2, 1)),
    "cholesterol_level": ("cholesterol", (1, 2, 3)),
    "glucose_level": ("gluc", (1, 2, 3)),
    "smoking_status": ("smoke", (0, 1)),
    "alcohol_intake": ("alco", (0, 1)),
    "physical_activity": ("active", (0, 1)),
    "target": ("cardio", (0, 1)),
}

# Typical laboratory value of each level, in mg/dL.
CHOLESTEROL_MG_DL = {"Normal": 180, "Borderline High": 220, "High": 260}
GLUCOSE_MG_DL = {"Normal": 90, "Prediabetes": 110, "Diabetes": 140}

MAIN_MEASURES = ("systolic_bp", "diastolic_bp", "age_years", "bmi")
SCORES = (
    "systolic_age_risk",
    "diastolic_age_risk",
    "metabolic_syndrome_score",
    "low_risk_paradox_score",
)
RISK_FACTORS = tuple(column for column in LABEL_COLUMNS if column != "target")

# Model features, in storage order.
FEATURES = MAIN_MEASURES + SCORES + RISK_FACTORS

# Default values for features omitted from a scoring request.
REQUEST_DEFAULTS = {
    "systolic_bp": 120.0,
    "diastolic_bp": 80.0,
    "age_years": 50.0,
    "bmi": 25.0,
    "systolic_age_risk": 0.0,
    "diastolic_age_risk": 0.0,
    "metabolic_syndrome_score": 0.0,
    "low_risk_paradox_score": 0.0,
    "sex": 1.0,
    "cholesterol_level": 1.0,
    "glucose_level": 1.0,
    "smoking_status": 1.0,
    "alcohol_intake": 1.0,
    "physical_activity": 2.0,
}

# Feature display names for clinician-facing reports.
DISPLAY_NAMES = {
    "systolic_bp": "Systolic Blood Pressure",
    "diastolic_bp": "Diastolic Blood Pressure",
    "age_years": "Age (Years)",
    "bmi": "Body Mass Index",
    "systolic_age_risk": "Systolic-Age Risk",
    "diastolic_age_risk": "Diastolic-Age Risk",
    "metabolic_syndrome_score": "Metabolic Syndrome Score",
    "low_risk_paradox_score": "Low-Risk Paradox Score",
    "sex": "Sex",
    "cholesterol_level": "Cholesterol Level",
    "glucose_level": "Glucose Level",
    "smoking_status": "Smoking Status",
    "alcohol_intake": "Alcohol Intake",
    "physical_activity": "Physical Activity",
}
