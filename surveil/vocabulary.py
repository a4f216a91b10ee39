"""Code lists and constants from the data dictionary."""

DISCHARGE_DATASET = "hospital_discharge"
REGISTRY_DATASET = "reportable_disease_registry"

# Missing-value tokens that spreadsheets and statistics packages write into extracts.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The medical record number (MRN) that facilities assign to every unidentified patient.
PLACEHOLDER_MRN = "MRN0000000000"
PLACEHOLDER_ZIP = "00000"

# Inclusive bounds for plausible ages (in years) and for the study period.
AGE_RANGE = (0, 120)
STUDY_YEARS = (2020, 2023)

# Standardized sex values, and the raw codes that map to Male and Female.
UNKNOWN = "Unknown"
SEXES = ("Male", "Female", UNKNOWN)
SEX_CODES = {
    "Male": ("M", "MALE", "Male", "1"),
    "Female": ("F", "FEMALE", "Female", "2"),
}
LENIENT_SEX_CODES = {
    "Male": ("M", "MALE", "1"),
    "Female": ("F", "FEMALE", "0", "2"),
}

# ICD-10 chapters keyed by the first letter of the diagnosis code, followed by the short-list subset.
ICD10_CHAPTERS = {
    "A": "Infectious / Parasitic",
    "B": "Infectious / Parasitic",
    "C": "Neoplasms",
    "D": "Blood / Immune",
    "E": "Endocrine / Metabolic",
    "F": "Mental / Behavioral",
    "G": "Nervous System",
    "H": "Eye / Ear",
    "I": "Circulatory",
    "J": "Respiratory",
    "K": "Digestive",
    "L": "Skin",
    "M": "Musculoskeletal",
    "N": "Genitourinary",
    "O": "Pregnancy",
    "P": "Perinatal",
    "Q": "Congenital",
    "R": "Symptoms / Signs",
    "S": "Injury / Poisoning",
    "T": "Injury / Poisoning",
    "Z": "Factors / Health Status",
}
SHORT_ICD10_CHAPTERS = {letter: ICD10_CHAPTERS[letter] for letter in "ABCEIJKN"}

# Maps each indicator column of the flagged registry to the keyword that sets it.
CONDITION_KEYWORDS = {
    "is_salmonella": "SALMONELLA",
    "is_campylobacter": "CAMPYLOBACTER",
    "is_ecoli": "COLI",
    "is_listeria": "LISTERIA",
    "is_hepatitis_a": "HEPATITIS A",
    "is_shigella": "SHIGELLA",
    "is_vibrio": "VIBRIO",
    "is_cryptosporidium": "CRYPTOSPORIDIUM",
}
