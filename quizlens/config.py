"""Default rules and thresholds of the assessment reports.

Every operator takes these as parameters; the values here are the defaults
that reproduce the standard report.  Strings keep their exact non-ASCII
characters, written as escapes: U+2011 (non-breaking hyphen), U+2013 (en
dash) and U+202F (narrow no-break space).
"""

from __future__ import annotations

from dataclasses import dataclass

NB_HYPHEN = "‑"
EN_DASH = "–"
NARROW_NBSP = " "

# Ordered topic rules: the first key contained in the lower-cased question wins.
TOPIC_RULES: tuple[tuple[str, str], ...] = (
    ("security categorization", "Security Categorization"),
    ("rmf roles", "RMF Roles"),
    ("fips 199", f"FIPS{NB_HYPHEN}199"),
    ("system description", "System Description"),
)
DEFAULT_TOPIC = "Other"

# Four-point agreement scale, matched on the whole lower-cased, untrimmed answer.
LIKERT_SCALE: tuple[tuple[str, int], ...] = (
    ("strongly disagree", 1),
    ("disagree", 2),
    ("agree", 3),
    ("strongly agree", 4),
)
TOP_BOX = (3, 4)


@dataclass(frozen=True)
class Construct:
    """A survey construct: questions chosen by literal, case-insensitive keywords."""

    id: str
    label: str
    keywords: tuple[str, ...]


# Survey constructs of the KPI report, in report order.
ROLE_CLARITY = Construct("role_clarity", "role clarity", ("role", "responsibilities"))
CONFIDENCE_GROUPS: tuple[Construct, ...] = (
    Construct("confidence_1", "confidence",
              ("map security", "privacy requirements", f"NIST 800{NB_HYPHEN}53")),
    Construct("confidence_2", "confidence",
              ("detail/describe the key RMF roles", "Authorizing Official")),
    Construct("confidence_3", "confidence", ("compose each section", "system description")),
)
PRACTICAL = Construct("practical", "practical application", ("improve",))
USEFULNESS = Construct("usefulness", "training usefulness", ("useful",))
NEW_LEARNING = Construct("new_learning", "new learning",
                         ("learned something new", "new information"))
RECOMMENDATION = Construct("recommendation", "training recommendation",
                           ("recommend", "would recommend"))

SURVEY_CONSTRUCTS: tuple[Construct, ...] = (
    ROLE_CLARITY, *CONFIDENCE_GROUPS, PRACTICAL, USEFULNESS, NEW_LEARNING, RECOMMENDATION,
)

# Per-participant construct columns of the participant profile (column: keywords).
PARTICIPANT_CONSTRUCTS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("role_clarity", ("role",)),
    ("confidence", ("confidence", "map security", "rmf roles", "system description")),
    ("practical", ("improve",)),
    ("usefulness", ("useful",)),
    ("new_learning", ("learned something new",)),
    ("recommendation", ("recommend",)),
)

# Keyword of the questions whose pre and post ratings are paired for role clarity.
ROLE_PAIR_KEYWORDS = ("role",)
# Keyword of the survey item that carries the planned change.
PLANNED_CHANGE_KEYWORDS = ("improve",)

TARGET_SCORE = 6000.0
MASTERY_THRESHOLD = 80.0
CONFIDENCE_STEP = 0.5
KNOWLEDGE_GAPS_N = 5
TOPIC_EXTREMES_N = 3
TOP_WORDS_N = 20

# Stop words removed from feedback before counting words.
STOP_WORDS: tuple[str, ...] = (
    "a", "an", "and", "as", "at", "be", "been", "by", "could", "for", "from", "in", "is",
    "it", "its", "of", "on", "per", "should", "that", "the", "these", "this", "those", "to",
    "was", "were", "will", "with", "would",
)

# Spreadsheet cell texts that count as empty when decoding workbooks.
MISSING_MARKERS: tuple[str, ...] = (
    "N/A", "NA", "n/a", "NULL", "null", "None", "NaN", "nan", "#N/A", "",
)

# File-name rules of export files.
EXPORT_NAME_TOKEN = "kahoot"
EXPORT_EXTENSIONS = ("xlsx", "xls")
LOCK_FILE_PREFIX = "~$"
SESSION_PATTERN = r"rmf(\d{2})"
SESSION_LABEL_PREFIX = "Training "

# KPI labels of the metrics summary report; `{}` placeholders are filled per row.
LABEL_MEAN_BEFORE = "Average knowledge score before training"
LABEL_MEAN_AFTER = "Average knowledge score after training"
LABEL_GAIN = f"Average percentage{NB_HYPHEN}point improvement"
LABEL_PCT_IMPROVED = "Percentage of participants whose scores improved"
LABEL_TARGET_BEFORE = "Percentage of participants meeting target proficiency before training"
LABEL_TARGET_AFTER = "Percentage of participants meeting target proficiency after training"
LABEL_TOPIC_BEFORE = f"Knowledge percentage correct {EN_DASH} {{topic}} before training"
LABEL_TOPIC_AFTER = f"Knowledge percentage correct {EN_DASH} {{topic}} after training"
LABEL_TOPIC_IMPROVEMENT = f"Knowledge improvement {EN_DASH} {{topic}}"
LABEL_LIKERT_BEFORE = "Average {label} before training"
LABEL_LIKERT_AFTER = "Average {label} after training"
LABEL_LIKERT_INCREASE = "Percent increase in average {label}"
LABEL_LIKERT_TOP_BEFORE = (
    "Percent of participants rating {label} as Agree or Strongly Agree before training")
LABEL_LIKERT_TOP_AFTER = (
    "Percent of participants rating {label} as Agree or Strongly Agree after training")
LABEL_CONFIDENCE_TARGET = "Target confidence score after training"
LABEL_CONFIDENCE_MEETING = "Percent of participants meeting the confidence target after training"
LABEL_LOWEST_QUESTION = f"Lowest{NB_HYPHEN}scoring question {EN_DASH} '{{question}}'"
LABEL_DOMAIN_DIFFICULTY = f"Domain difficulty {EN_DASH} {{topic}}"
LABEL_HARDEST_DOMAIN = f"Hardest domain {EN_DASH} {{topic}}"
LABEL_EASIEST_DOMAIN = f"Easiest domain {EN_DASH} {{topic}}"
LABEL_HARDEST_QUESTION = f"Hardest knowledge question {EN_DASH} session {{session}} ({{timepoint}})"
LABEL_EASIEST_QUESTION = f"Easiest knowledge question {EN_DASH} session {{session}} ({{timepoint}})"
LABEL_ROLE_IMPROVED = "Percent of participants whose role clarity rating improved"
LABEL_CONFIDENCE_CHANGE = f"Average confidence change (after {EN_DASH} before)"
LABEL_PLANNED_CHANGE = "Percent of participants who identified at least one planned change"
LABEL_MASTERY = (
    f"Percent of participants meeting target ({{threshold}}{NARROW_NBSP}%) in domain {{topic}}")
