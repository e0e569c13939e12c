"""PII detection in text, with canonicalisation to match mentions of the same entity."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    concat,
    concat_ws,
    format_string,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    transform,
    when,
)

from buspulse.llm.expressions import case_when, let, matches

# Common given names by script and gender.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): "Mary Patricia Jennifer Elizabeth Barbara Susan Jessica Margaret Emily Olivia Sophie Maria"
    " Julia Claudia Ursula Monika Isabelle Camille Carmen Lucía Giulia Francesca Fatima Priya",
    (
        "latin",
        "male",
    ): "James John Robert Michael William David Richard Joseph Thomas Charles Daniel Peter"
    " Wolfgang Klaus Jürgen Jacques François Javier José Miguel Giuseppe Luca Ahmed Rajesh",
    (
        "cyrillic",
        "female",
    ): "Анна Мария Елена Ольга Наталья Ирина Татьяна Светлана Екатерина Юлия",
    (
        "cyrillic",
        "male",
    ): "Александр Сергей Дмитрий Андрей Алексей Иван Михаил Николай Владимир Павел",
    ("greek", "female"): "Μαρία Ελένη Αικατερίνη Βασιλική Σοφία Αγγελική",
    ("greek", "male"): "Γιώργος Δημήτρης Κωνσταντίνος Γιάννης Νίκος Παναγιώτης",
}
_GIVEN_NAME_PATTERN = "|".join(" ".join(GIVEN_NAMES.values()).split())
_TITLE_PATTERN = (
    r"(?:Mr|Mrs|Ms|Mx|Dr|Prof|Sr|Sra)\.?|Miss|Herr|Frau|Mme|Madame|Monsieur|Señora?"
)
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_CAPITALISED_WORD_PATTERN = r"(?:Ma?c|O')?\p{Lu}\p{Ll}{1,30}(?:-\p{Lu}\p{Ll}{1,30})?"
# Gendered suffixes of Slavic and Greek surnames.
GENDERED_SUFFIX_PATTERN = r"(?<=\p{L}{2})(?:(?:ов|ев|ин)а?|ский|ская|ος|ου|ης|η)$"

# Regex for each entity kind, in priority order.
_ENTITY_PATTERNS = {
    "email": r"[\p{L}\p{N}_][\p{L}\p{N}._%+-]{0,127}+@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}",
    "ipv4": rf"(?:{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "card": r"\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "phone": r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|\+\d(?:[ .-]?\(?\d\)?){8,13}(?<=\d)",
    "iban": r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4})(?: ?\d{4}){2,6}(?: ?\d{1,3})?",
    "given_name": _GIVEN_NAME_PATTERN,
    "surname": _CAPITALISED_WORD_PATTERN,
    "credential": "(?=[+/_.=-]{0,3}[A-Za-z0-9])[A-Za-z0-9+/_.=-]{12,1024}",
}
# Lookarounds that must hold at the start of a match for it to count as PII.
_CONTEXT_PATTERNS = {
    "ipv4": r"(?=(?:\d++\.){3}\d++(?!\.\d))(?<!\d\.)",
    "given_name": r"(?=\p{Lu}\p{Ll}++ (?:O')?\p{Lu}\p{Ll})",
    "surname": rf"(?=\p{{Lu}})(?:(?<=\b(?:{_TITLE_PATTERN}) )|(?<=\p{{Ll}} )(?<=(?<!\p{{L}})(?:{_GIVEN_NAME_PATTERN}) ))",
    "credential": r"""(?=\S{12})(?<=(?i:password|passwd|secret|token|api_?key)["']? {0,4}[:=] {0,4}["']?)""",
}
_ENTITY_IN_CONTEXT_PATTERN = "|".join(
    f"{_CONTEXT_PATTERNS.get(kind, '')}(?:{regex})"
    for kind, regex in _ENTITY_PATTERNS.items()
)
_WORD_BOUNDARY_TEMPLATE = r"(?<![\p{L}\p{N}])(?:%s)(?![\p{L}\p{N}])"


def extract_mentions(text: Column) -> Column:
    """Return the PII matches in ``text``, each with its ``kind`` and ``canonical`` form.

    Names are detected by a title or a listed given name. Once detected, every occurrence in that text is matched.
    """

    def rescan_with_known_names(detected: Column) -> Column:
        names = array_distinct(
            F.filter(
                detected, lambda value: value.rlike(f"^{_CAPITALISED_WORD_PATTERN}$")
            )
        )
        name_pattern = when(
            size(names) > 0, format_string(r"(?=\p{Lu})(?:%s)", array_join(names, "|"))
        )
        pattern = format_string(
            _WORD_BOUNDARY_TEMPLATE,
            concat_ws("|", lit(_ENTITY_IN_CONTEXT_PATTERN), name_pattern),
        )
        return transform(
            matches(when(size(detected) > 0, text).otherwise(""), pattern),
            classify_match,
        )

    def classify_match(match: Column) -> Column:
        kind = case_when(
            (match.value.rlike(f"^(?:{regex})$"), kind)
            for kind, regex in _ENTITY_PATTERNS.items()
        )
        return let(
            kind,
            lambda match_kind: match.withField("kind", match_kind).withField(
                "canonical", _canonicalize(match_kind, match.value)
            ),
        )

    return let(
        regexp_extract_all(
            text, lit(_WORD_BOUNDARY_TEMPLATE % _ENTITY_IN_CONTEXT_PATTERN), 0
        ),
        rescan_with_known_names,
    )


def _canonicalize(kind: Column, value: Column) -> Column:
    """Normalise case, separators, leading zeros and gendered suffixes; add the North American country code."""
    compact = regexp_replace(value, "[^0-9A-Z]", "")
    return (
        when(kind.isin("email", "credential"), lower(value))
        .when(kind == "ipv4", regexp_replace(value, r"\b0+(?=\d)", ""))
        .when(kind == "given_name", value)
        .when(
            kind == "surname", lower(regexp_replace(value, GENDERED_SUFFIX_PATTERN, ""))
        )
        .when((kind == "phone") & ~value.startswith("+"), concat(lit("1"), compact))
        .otherwise(compact)
    )
