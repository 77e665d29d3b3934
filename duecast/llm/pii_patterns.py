"""Java regular expressions and name lists for detecting each kind of PII."""

# Common given names by script and gender.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """Alice Anna Barbara Camille Carmen Claire Elizabeth Emily Emma Hannah
        Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lucía Maria Marie Mary Olivia Patricia
        Sarah Sofia Sophie Susan""".split(),
    (
        "Latin",
        "male",
    ): """Antonio Bob Carlos Charles Daniel David Hans James Javier Jean John José
        Joseph Juan Jürgen Klaus Louis Luis Mark Michael Miguel Paul Peter Pierre Richard Robert
        Thomas William""".split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей".split(),
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}
# Honorifics that precede a surname.
TITLES = "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Mx Prof Señor Señora Sr Sra".split()
# Suffixes that indicate gender in Russian and Greek surnames.
GENDERED_ENDING = r"(?<=..)((?:ов|ев|ин)а?|ск(?:ий|ая)|ος|ου|[ηα]ς?)$"

NAME_PATTERN = r"\p{Lu}\p{Ll}{1,30}+(?:-?\p{Lu}\p{Ll}{1,30}+)?"
TITLE_PATTERN = rf"(?:{'|'.join(TITLES)})\.?"
GIVEN_NAME_PATTERN = (
    f"(?:{'|'.join(name for names in GIVEN_NAMES.values() for name in names)})"
)
# This lookahead rejects most words before the title and given name alternations are tried.
_CAPITALISED_PAIR_LOOKAHEAD = r"(?=\p{Lu}\p{Ll}++\.? \p{Lu})"
PERSON_PATTERN = f"{_CAPITALISED_PAIR_LOOKAHEAD}(?:{TITLE_PATTERN} (?:{GIVEN_NAME_PATTERN} ){{0,2}}|(?:{GIVEN_NAME_PATTERN} ){{1,2}}){NAME_PATTERN}"

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
# PII kinds that start with a digit, plus sign or parenthesis. The first match takes precedence.
NUMBER_PATTERNS = {
    "ipv4": rf"(?:{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}",
    "card": r"\d{15,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    r"|\+\d(?:[ .()-]{0,2}\d){8,14}",
}
IDENTIFIER_PATTERNS = {
    "email": r"[\p{L}\d_][\p{L}\d._%+-]{0,63}+@(?:[\p{L}\d-]{1,63}+\.){1,8}\p{L}{2,24}",
    "ipv6": r"(?:\p{XDigit}{1,4}:){7}\p{XDigit}{1,4}",
    "iban": r"[A-Z]{2}\d{2} ?[A-Z\d]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?",
}
# Service-specific access key prefixes.
KEY_PREFIX_PATTERN = r"(?:AKIA|gh[opsu]_|sk-|xox[bp]-)"
_KEY_PATTERN = r"(?=[A-Za-z_+/-]{0,255}+\d)[\w+/-]{16,}"
_ASSIGNED_KEY_PATTERN = (
    rf"""(?<=(?i:token|key|secret|password)["']? ?[=:] ?["']?){_KEY_PATTERN}"""
)
_SECRET_PATTERN = (
    rf"(?=[\w+/-]{{16}})(?:{KEY_PREFIX_PATTERN}{_KEY_PATTERN}|{_ASSIGNED_KEY_PATTERN})"
)

# Matches any PII mention, excluding numbers that are part of a decimal or version string. Cheap
# lookaheads rule out most kinds before their full patterns are tried.
MENTION_PATTERN = "|".join(
    [
        rf"(?!\p{{L}}++[ ,\n])(?:{'|'.join(IDENTIFIER_PATTERNS.values())}|{_SECRET_PATTERN})",
        rf"(?=[\d+(])(?<!\d\.)(?:{'|'.join(NUMBER_PATTERNS.values())})(?!\.\d)",
        PERSON_PATTERN,
    ]
)
WORD_START = r"(?<![\p{L}\d])"
WORD_END = r"(?![\p{L}\d])"


def with_word_boundaries(pattern: str) -> str:
    """Wrap a pattern so that a match cannot start or end inside a word."""
    return f"{WORD_START}(?:{pattern}){WORD_END}"
