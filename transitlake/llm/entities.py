"""Detect PII in text with regular expressions, using only built-in Spark functions.

Identifiers are matched by format. Person names are detected as a title or common given name
followed by a capitalised word; every occurrence of those name words in the document then counts as
a mention. Names in scripts without capital letters are not detected.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    flatten,
    length,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from transitlake.llm.names import GIVEN_NAMES, TITLES


class IdentifierPattern(NamedTuple):
    """Regexes for one `kind` of identifier: a non-sensitive prefix (`lead`), then the `value`."""

    kind: str
    lead: str
    value: str


_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = "[0-9A-Fa-f]"
_SECRET_NAME = r"(?i:(?:access|api|private|secret)[_-]?key|passw(?:or)?d|secret|token)"

# Order matters: the first matching pattern takes precedence.
IDENTIFIER_PATTERNS = (
    IdentifierPattern(
        "email",
        "",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    ),
    IdentifierPattern(
        "secret",
        rf"""{_SECRET_NAME}["']? ?[:=] ?["']?|Bearer """,
        r"""(?=[^\s"']{0,40}\d)[^\s"',;]{7,}[A-Za-z0-9]""",
    ),
    IdentifierPattern(
        "secret",
        "AKIA|gh[opsu]_|sk-|xox[bp]-",
        r"(?=[A-Za-z_-]*+\d)[\w-]{15,}[A-Za-z0-9]",
    ),
    IdentifierPattern(
        "iban", "", r"[A-Z]{2}\d{2} ?[A-Z0-9]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?"
    ),
    IdentifierPattern(
        "card", "", r"\d{16}|\d{4}(?:[ -]\d{4}){3}|3[47]\d{2}[ -]?\d{6}[ -]?\d{5}"
    ),
    IdentifierPattern("ssn", "", r"\d{3}-\d{2}-\d{4}"),
    IdentifierPattern("ipv4", "", rf"(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)"),
    IdentifierPattern(
        "ipv6",
        "",
        rf"(?:{_HEX}{{1,4}}:){{7}}{_HEX}{{1,4}}|(?:{_HEX}{{1,4}}:){{2,6}}(?::{_HEX}{{1,4}}){{1,5}}",
    ),
    IdentifierPattern("mac", "", rf"(?:{_HEX}{{2}}:){{5}}{_HEX}{{2}}"),
    IdentifierPattern(
        "phone", r"(?:\+?1[ .-]|\+1)?", r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
    ),
    IdentifierPattern(
        "phone",
        r"\+\d{1,3}[ .-]|\+[17]|\+\d\d",
        r"(?:\(\d{1,4}\)|\d)(?:[ .-]?\d){6,11}",
    ),
)

_LEFT_BOUNDARY = r"(?<![\p{L}\p{N}])"
_RIGHT_BOUNDARY = r"(?![\p{L}\p{N}])"
_NOT_IN_A_NUMBER = r"(?!(?<=\d\.)\d)"
_IDENTIFIER = "|".join(
    f"(?:{pattern.lead})(?:{pattern.value})" for pattern in IDENTIFIER_PATTERNS
)
# Every identifier contains a digit, "@" or ":", so most prose can skip the full regex.
_IDENTIFIER_PREFILTER = "[0-9@:]"

_ALL_GIVEN_NAMES = [name for pool in GIVEN_NAMES.values() for name in pool]
_GIVEN = f"(?:{'|'.join(_ALL_GIVEN_NAMES)})"
_TITLE = rf"(?:{'|'.join(TITLES)})\.? "
_NAME = r"(?:O'|Ma?c)?\p{Lu}\p{Ll}{1,30}+(?:-\p{Lu}\p{Ll}{1,30}+)?"
_PERSON = (
    rf"(?=\p{{Lu}}\p{{Ll}}{{1,12}}+\.? \p{{Lu}}){_LEFT_BOUNDARY}"
    rf"(?:(?:{_TITLE}){{1,2}}(?:{_NAME} )?|(?:{_GIVEN} ){{1,2}}){_NAME}{_RIGHT_BOUNDARY}"
)


def find_entities(docs: DataFrame) -> DataFrame:
    """Return one row per mention: `doc_id`, `start` (0-based, in code points), `kind` and `value`.

    Null or empty text produces no rows, and duplicate input rows count once.
    """
    mention_window = Window.partitionBy("doc_id", "text_hash").orderBy("mention_no")
    end = F.sum(col("gap") + length("lead") + length("value")).over(mention_window)
    start = (end - length("value")).alias("start")
    return extract_mentions(docs).select("doc_id", start, "kind", "value")


def extract_mentions(docs: DataFrame) -> DataFrame:
    """Extract the matches of `build_mention_pattern` for each `doc_id` and `text_hash`.

    Each match has a sequential `mention_no`, a `kind`, `lead` and `value`, and the length of the
    preceding unmatched text (`gap`). The first match also carries the document's `names`.
    """
    name_tokens = flatten(
        transform(_extract_matches("text", lit(_PERSON)), lambda x: split(x, r"\.? "))
    )
    # Sort descending so each name precedes its own prefixes in the regex alternation.
    sorted_names = sort_array(array_except(name_tokens, lit(TITLES)), asc=False)
    # The explode stops Spark from inlining the name search into the filter and evaluating it twice.
    names = explode(array(array_join(sorted_names, "|")))
    candidate_docs = docs.select("doc_id", "text", names.alias("names")).where(
        (col("names") != "") | col("text").rlike(_IDENTIFIER_PREFILTER)
    )
    pattern = build_mention_pattern(col("names"))
    gaps = transform(split("text", pattern), lambda gap: length(gap))
    matches = arrays_zip(
        _extract_matches("text", pattern).alias("match"), gaps.alias("gap")
    )
    mentions = (
        candidate_docs.select(
            "doc_id", xxhash64("text").alias("text_hash"), "names", "text"
        )
        .select(
            "doc_id",
            "text_hash",
            "names",
            posexplode(matches).alias("mention_no", "found"),
        )
        .where("found.match IS NOT NULL")
        .withColumn("shape", _classify(col("found.match")))
    )
    return mentions.selectExpr(
        "doc_id",
        "text_hash",
        "mention_no",
        "IF(mention_no = 0, names, NULL) AS names",
        "found.gap",
        "shape.*",
        "substr(found.match, length(shape.lead) + 1) AS value",
    ).distinct()


def build_mention_pattern(names: Column) -> Column:
    """Build a regex matching any identifier or any of a document's pipe-separated `names`."""
    alternatives = concat_ws("|", lit(_IDENTIFIER), nullif(names, lit("")))
    return concat(
        lit(f"{_LEFT_BOUNDARY}{_NOT_IN_A_NUMBER}(?:"),
        alternatives,
        lit(f"){_RIGHT_BOUNDARY}"),
    )


def _extract_matches(text_col: str, pattern: Column) -> Column:
    return regexp_extract_all(text_col, pattern, 0)


def _classify(match: Column) -> Column:
    def build_label(kind: Column, prefix: Column) -> Column:
        return struct(kind.alias("kind"), prefix.alias("lead"))

    cases = []
    for pattern in IDENTIFIER_PATTERNS:
        anchored_regex = f"^({pattern.lead})(?:{pattern.value})$"
        prefix = regexp_extract(match, anchored_regex, 1)
        cases.append(
            when(match.rlike(anchored_regex), build_label(lit(pattern.kind), prefix))
        )
    name_kind = when(match.isin(_ALL_GIVEN_NAMES), "given_name").otherwise("name")
    return coalesce(*cases, build_label(name_kind, lit("")))
