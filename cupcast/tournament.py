"""Tournament constants that jobs use as defaults."""

CURRENT_YEAR = 2026

# Hosts of editions that are not yet in the historical source data.
UPCOMING_HOSTS = {2026: "United States / Mexico / Canada"}

# Label or score column -> published stage name, ordered from latest stage to earliest.
STAGES = {
    "winner": "champion",
    "finalist": "finalist",
    "semi_finalist": "semifinalist",
    "quarter_finalist": "quarterfinalist",
}
TARGETS = tuple(STAGES)

MODEL_VERSION = "gbt_v1"

# LIKE pattern -> correct name, for names whose accents were corrupted by an encoding error.
NAME_REPAIRS = {"Cura%o": "Curaçao"}

# Alias -> canonical name. Used to seed the warehouse when no alias table is provided.
STARTER_ALIASES = {
    "Bosnia–Herz": "Bosnia and Herzegovina",
    "Cabo Verde": "Cape Verde",
    "Congo DR": "DR Congo",
    "Côte d'Ivoire": "Ivory Coast",
    "Cura?o": "Curaçao",
    "Czechia": "Czech Republic",
    "IR Iran": "Iran",
    "Korea Republic": "South Korea",
    "Türkiye": "Turkey",
    "USA": "United States",
}
