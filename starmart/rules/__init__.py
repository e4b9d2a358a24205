"""Default rule data for the vocabulary cleaners.

These are the service's own spellings, aliases, cue words and deny lists,
collected from years of free-text entry. They are parameters of the cleaners:
callers can pass other tables. The two long tables (nationality aliases and
action-type service topics) live beside this module as CSV files.
"""

from __future__ import annotations

import csv
from functools import lru_cache
from importlib import resources
from typing import NamedTuple

MISSING = "Missing entry"
INVALID = "Invalid entry"
SIGNALS = (MISSING, INVALID)
# A whole value that is a number.
NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# ---------------------------------------------------------------- gender
# Controlled gender labels, in the order of the service's dropdown.
GENDER_FEMALE = "Female (including trans woman)"
GENDER_MALE = "Male (including trans man)"
GENDER_NON_BINARY = "Non-binary"
GENDER_OTHER = "Other (not listed)"
GENDER_PREFER_NOT = "Prefer not to say"
GENDER_LABELS = [GENDER_FEMALE, GENDER_MALE, GENDER_NON_BINARY, GENDER_OTHER, GENDER_PREFER_NOT]

# Characters taken out of a value before its plain form is looked up.
GENDER_PUNCTUATION = ".,;:'`-_()/\\"

# Personal names found in the gender field.
GENDER_NAME_WORDS = [
    "f4", "muhammad", "radlinski", "patricia", "conrod", "bahram", "liyana", "audrey",
    "ezzuldin", "zahra", "malik", "omer gul", "najib", "michael", "amir", "mebrahmton",
    "adem", "marin", "mario", "vladyslaz", "allaalrahman", "shamsan", "fumilola roberta",
    "mehdi", "ana", "massoud", "bernice",
]
# Words that staff typed for female.
GENDER_FEMALE_SPELLINGS = [
    "femail", "femal", "femalle", "femele", "femae", "femaale", "feamle", "feale", "femnale",
    "femaile", "ffemale", "famale", "fremale", "frmale", "fe", "fmale", "famle", "famele",
    "fenale", "fenmale", "femalr", "famel", "feamil", "fem", "feml", "emale", "women",
    "woman", "fale", "fenake", "femakle", "femle", "femali", "ff", "femal3", "feminin",
    "femanle", "fema", "femaie", "fermale", "daughter", "girl", "f",
]
# Words that staff typed for male.
GENDER_MALE_SPELLINGS = [
    "mail", "mal", "maale", "male", "maler", "maled", "make", "mle", "maile", "malr", "nale",
    "mn", "m?", "mr", "mlae", "malle", "ma", "men", "malw", "man", "boy", "son", "m",
]


class ValueRule(NamedTuple):
    """A value gets `label` when its form is one of `words` or holds a match of `pattern`.

    The form is the value as typed, or with `plain` the value without punctuation. `reason` says
    what an invalid value is instead.
    """

    label: str
    words: list[str]
    pattern: str | None = None
    plain: bool = False
    reason: str | None = None


# The first rule that matches decides; a value that none matches goes to review.
GENDER_RULES = [
    ValueRule(MISSING, ["", "none", "not captured", "not recorded"]),
    ValueRule(GENDER_PREFER_NOT, ["n/a", "na", "n a", "unspecified", "not specified"], "prefer not"),
    ValueRule(INVALID, [".", "..", "-", ",", "--", "/", "\\", "...", "'"], reason="punctuation"),
    ValueRule(INVALID, [], NUMBER, reason="number or address"),
    ValueRule(
        INVALID, [], "flat|room|road|waterloo|street|^st | st | st$| ave|hotel|homeless|@", reason="number or address",
    ),
    ValueRule(INVALID, ["english", "indian", "gender", "mrs", "ms", "miss"], reason="other attribute"),
    ValueRule(INVALID, ["w", "o", "r", "a", "b", "g", "t", "n"], reason="single letter"),
    ValueRule(INVALID, GENDER_NAME_WORDS, reason="personal name"),
    ValueRule(GENDER_PREFER_NOT, ["prefer not to say"], plain=True),
    ValueRule(GENDER_OTHER, ["other not listed", "other", "both"], plain=True),
    ValueRule(GENDER_FEMALE, ["female including trans woman"], plain=True),
    ValueRule(GENDER_MALE, ["male including trans man"], plain=True),
    ValueRule(GENDER_FEMALE, [], "^(?=.*trans).*(she|male to female|mtf|trans ?woman)", plain=True),
    ValueRule(GENDER_MALE, [], "^(?=.*trans).*(he|female to male|ftm|trans ?man)", plain=True),
    ValueRule(GENDER_OTHER, [], "trans", plain=True),
    ValueRule(GENDER_NON_BINARY, ["non binary", "nb"], "nonbinary", plain=True),
    ValueRule(GENDER_MALE, GENDER_MALE_SPELLINGS, "nephew", plain=True),
    ValueRule(GENDER_FEMALE, GENDER_FEMALE_SPELLINGS, "female", plain=True),
    ValueRule(GENDER_MALE, [], "^male", plain=True),
]

# ---------------------------------------------------------------- employment
EMPLOYMENT_MISSING_WORDS = ["none"]
# Specific phrases and their labels.
EMPLOYMENT_PHRASES = {
    "no permission to work": "Not Allowed To Work",
    "not seeking work": "Unavailable For Work",
    "retired": "Unavailable For Work",
    "other": "Unavailable For Work",
    "no work status": "Unavailable For Work",
    "career": "Unavailable For Work",
}
# Unemployment spellings, mapped to "Job Seeker".
EMPLOYMENT_JOB_SEEKER = [
    "unemployed", "uemployed", "unemplyed", "unemployment", "unemployer",
    "long term unemployed", "long-term unemployed", "longterm unemployed",
    "unemolyed", "unemloyed", "long term unemplyed", "un", "umemployed",
    "unempoyed", "unempolyed", "unrmployed", "unemplopyed", "un employed",
    "unemploued", "umrmployed",
]
# Employment spellings, mapped to "Employed".
EMPLOYMENT_EMPLOYED = ["self employed", "self-employed", "selfemployed", "employed", "private"]
# Wrong-field entries, fragments and numbers.
EMPLOYMENT_NOISE = [
    "niot", "3", "2", "f", "gov.uk", "internet", "eun", "u", "cab",
    "friend", "no perfriend", "i", "not e", "not ee", "no", "no se",
]

# ---------------------------------------------------------------- action type
# Lower-cased spellings of contact channels and their controlled labels. The stored
# value "Face to Face" is shown as "Advice" by the case-management front end.
ACTION_TYPE_ALIASES = {
    "face to face": "Advice",
    "0800 enquiry": "0800",
    "application": "Application submitted",
    "archived": "File Archived",
    "case checking": "Case Checking",
    "class": "Class/workshop",
    "client care letter (oisc)": "Client Care Letter (OISC)",
    "email": "Email",
    "file archived": "File Archived",
    "file destroyed": "File Destroyed",
    "home visit": "Home visit",
    "letter": "Letter",
    "meeting with professionals": "Meeting with Professionals",
    "online enquiry": "Online enquiry",
    "outreach": "Outreach",
    "post collection": "Post collection",
    "preperation": "Preparation",
    "referral": "Referral",
    "signpost": "Signpost",
    "signposting": "Signpost",
    "singnpostt": "Signpost",
    "telephone": "Telephone",
    "text message": "Text message",
    "unattended/unresponsive/disengaged": "Unattended/Unresponsive/Disengaged",
    "update": "Update",
}

# ---------------------------------------------------------------- postcodes
# Outward-code letter prefixes used to infer a region the gazetteer leaves blank.
SCOTTISH_PREFIXES = ["AB", "DD", "DG", "EH", "FK", "G", "HS", "IV", "KA", "KW", "KY", "ML", "PA", "PH", "TD", "ZE"]
WELSH_PREFIXES = ["CF", "CH", "LD", "LL", "NP", "SA", "SY"]
SERVICE_AREA = "West Midlands"


def _read_csv(name: str) -> list[dict[str, str]]:
    text = resources.files(__package__).joinpath(name).read_text(encoding="utf-8")
    return list(csv.DictReader(text.splitlines()))


@lru_cache(maxsize=None)
def nationality_aliases() -> tuple[tuple[str, str], ...]:
    """(lower-cased trimmed key, label) pairs: country names, misspellings, codes,
    listed dual entries, and seven junk keys labelled Invalid entry."""
    return tuple((r["key"], r["label"]) for r in _read_csv("nationality_aliases.csv"))


@lru_cache(maxsize=None)
def action_type_topics() -> tuple[str, ...]:
    """Lower-cased service topics and fragments typed as an action type; all invalid."""
    return tuple(r["key"] for r in _read_csv("action_type_topics.csv"))
