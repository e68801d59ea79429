"""Pseudonymise PII with keyed, format-preserving surrogates, using only built-in Spark functions.

Mentions that differ only in case or separators share an identity, and each identity maps to one
surrogate across the corpus. Surrogates preserve the original format, case and script: digits map to
digits and vowels to vowels, cards and IBANs get valid check digits, IP addresses stay in range, and
names keep their gender suffix. A known given name maps to another of the same gender and script.

A surrogate is regenerated if it collides with an original value of the same kind or with another
identity's surrogate. If a short format runs out of values, the surrogate is lengthened. Given names
are rotated within their list, which keeps them distinct without retries.
"""

import hmac
from collections.abc import Callable
from functools import reduce
from itertools import count, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_size,
    asc_nulls_first,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    expr,
    left,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract,
    regexp_replace,
    reverse,
    row_number,
    sha2,
    sort_array,
    split,
    str_to_map,
    struct,
    substr,
    transform,
    translate,
    upper,
    when,
    xxhash64,
    zip_with,
)

from transitlake.llm.entities import build_mention_pattern, extract_mentions
from transitlake.llm.names import GENDER_ENDINGS, GIVEN_NAMES
from transitlake.llm.selection import prepare_lookup_table
from transitlake.operators.joins import join_lookup
from transitlake.sources.storage import checkpoint

_FORMAT_PRESERVING_ATTEMPTS = 6

# Entity kinds whose separators are only formatting and are not part of the identity.
_KINDS_WITH_SEPARATORS = ("card", "iban", "phone", "ssn")
_SEPARATOR = "[^0-9A-Za-z]"

# Prefixes and suffixes excluded from substitution: card network, country code, top-level domain and
# gender suffix. The patterns also cover check digits, which are recomputed.
_PRESERVED_PREFIX_PATTERNS = {"card": "^.", "iban": "^...."}
_PRESERVED_SUFFIX_PATTERNS = {
    "card": ".$",
    "email": r"\.[^.]+$",
    "name": f"(?<=..)(?:{'|'.join(GENDER_ENDINGS)})$",
}

# Replacement alphabets for lower-case characters. The first matching character class applies.
_ALPHABETS = {
    r"\p{N}": "0123456789",
    "[aeiouà-æè-ïò-öø-ü]": "aeiou",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстх",
    "[αάεέηήιίοόυύωώ]": "αεηιο",
    r"\p{IsGreek}": "βγδκλμνπρτφχ",
    r"\p{IsArabic}": "بتجحدرسعفقكلمنهي",
    r"\p{IsHebrew}": "אבגדהחילמנסרשת",
    r"\p{IsHan}": "王李张刘陈杨黄赵周吴明华文安平林",
    r"\p{IsHiragana}": "あいうえおかきくけこさしすせそ",
    r"\p{IsKatakana}": "アイウエオカキクケコサシスセソ",
    r"\p{IsHangul}": "김이박최정강민서준지현수영",
    r"\p{L}": "bcdfghjklmnprstvwz",
}

_IDENTITY_KEY = ["kind", "identity"]


def replace_entities(
    docs: DataFrame, secret_key: str | None = None, count_as: str | None = None
) -> DataFrame:
    """Replace PII in `text` with surrogates, optionally counting replacements in column `count_as`.

    Anyone with `secret_key` can test guesses of the original values, and the key is visible in
    Spark query plans. If omitted, it is derived from the affected texts and is only as secret and
    as stable as they are.

    Texts without PII, including null and empty texts, are unchanged. All rows and other columns are
    preserved, including duplicate rows and rows with a null `doc_id`.
    """
    mentions = checkpoint(
        extract_mentions(docs).withColumn("identity", _normalise_identity())
    )
    surrogates = build_surrogate_table(
        mentions, _derive_key(mentions) if secret_key is None else secret_key
    )
    replacement = struct(
        "mention_no", concat("lead", _apply_mention_format()).alias("text")
    )
    edits = prepare_lookup_table(
        join_lookup(mentions, surrogates, _IDENTITY_KEY)
        .groupBy(col("doc_id").alias("edited_id"), "text_hash")
        .agg(
            F.max("names").alias("names"),
            sort_array(collect_list(replacement))["text"].alias("replacements"),
        )
    )
    rows = docs.select(struct("*").alias("row"))
    joined = rows.join(
        edits,
        expr("row.doc_id <=> edited_id AND xxhash64(row.text) = text_hash"),
        "left",
    )
    segments = split("row.text", build_mention_pattern(col("names")))
    replaced_text = array_join(
        zip_with(segments, "replacements", lambda a, b: concat_ws("", a, b)), ""
    )
    text = when(col("replacements").isNotNull(), replaced_text).otherwise(
        col("row.text")
    )
    row = col("row").withField("text", text)
    if count_as is not None:
        row = row.withField(count_as, coalesce(array_size("replacements"), lit(0)))
    return joined.select(row.alias("row")).select("row.*")


def build_surrogate_table(identities: DataFrame, secret_key: str) -> DataFrame:
    """Assign a unique `surrogate` to each distinct (`kind`, `identity`) pair."""
    originals = checkpoint(identities.select(*_IDENTITY_KEY).distinct())
    is_given_name = col("kind") == "given_name"
    rotated_name = _build_given_name_map(secret_key)[col("identity")]
    assigned = [originals.where(is_given_name).withColumn("surrogate", rotated_name)]
    pending = originals.where(~is_given_name)
    reserved = pending.selectExpr("kind", "identity AS surrogate")
    # Reserved values have a null identity and sort first, so colliding candidates are rejected.
    collision_window = Window.partitionBy("kind", "surrogate").orderBy(
        asc_nulls_first("identity")
    )
    for attempt in count():
        candidates = checkpoint(
            _generate_candidates(pending, secret_key, attempt)
            .unionByName(reserved, allowMissingColumns=True)
            .withColumn("wins", row_number().over(collision_window) == 1)
            .where("identity IS NOT NULL")
        )
        assigned.append(candidates.where("wins").drop("wins"))
        reserved = reserved.union(assigned[-1].select("kind", "surrogate"))
        pending = candidates.where("NOT wins").select(*_IDENTITY_KEY)
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, assigned)


def _normalise_identity() -> Column:
    stripped = when(
        col("kind").isin(*_KINDS_WITH_SEPARATORS),
        regexp_replace("value", _SEPARATOR, ""),
    )
    return lower(coalesce(stripped, "value"))


def _derive_key(mentions: DataFrame) -> str:
    key_parts = [bit_xor(xxhash64("text_hash", lit(salt))) for salt in (0, 1)]
    return str(tuple(mentions.select("text_hash").distinct().select(key_parts).first()))


def _build_given_name_map(secret_key: str) -> Column:
    """Map each given name to the next one in its list in keyed HMAC order, wrapping around."""
    pairs = []
    for names in GIVEN_NAMES.values():
        ordered = sorted(
            names,
            key=lambda name: hmac.digest(secret_key.encode(), name.encode(), "sha256"),
        )
        pairs += map(":".join, pairwise([*ordered, ordered[0]]))
    return str_to_map(lit(",".join(pairs).lower()))


def _generate_candidates(
    identities: DataFrame, secret_key: str, attempt: int
) -> DataFrame:
    """Generate one candidate surrogate per identity, seeded by `secret_key` and `attempt`."""

    def extract_affix(patterns: dict[str, str]) -> Column:
        cases = [
            when(col("kind") == kind, regexp_extract("identity", pattern, 0))
            for kind, pattern in patterns.items()
        ]
        return coalesce(*cases, lit(""))

    inner_hash = sha2(
        concat_ws("|", lit(secret_key), lit(attempt), *_IDENTITY_KEY), 256
    )
    expansion = max(attempt + 1 - _FORMAT_PRESERVING_ATTEMPTS, 0)
    parts = identities.select(
        *_IDENTITY_KEY,
        sha2(concat(lit(secret_key), inner_hash), 256).alias("seed"),
        extract_affix(_PRESERVED_PREFIX_PATTERNS).alias("head"),
        extract_affix(_PRESERVED_SUFFIX_PATTERNS).alias("tail"),
    )
    body = "substr(identity, length(head) + 1, length(identity) - length(head) - length(tail))"
    candidates = parts.withColumn(
        "body", expr(f"repeat(left({body}, 1), {expansion}) || {body}")
    )
    candidates = candidates.withColumn(
        "is_hex", expr("kind != 'name' AND body RLIKE '^[0-9a-f:]+$'")
    )
    candidates = candidates.withColumn(
        "body", _map_characters(col("body"), _substitute_character)
    )
    prefix = col("head")
    body = col("body")
    kind = col("kind")
    surrogate = (
        when(
            kind == "card",
            concat(prefix, body, _luhn_check_digit(concat(prefix, body))),
        )
        .when(kind == "iban", _build_iban(left(prefix, lit(2)), body))
        .when(kind == "ipv4", _generate_ip_address(expansion))
        .otherwise(concat(prefix, body, "tail"))
    )
    return candidates.select(*_IDENTITY_KEY, surrogate.alias("surrogate"))


def _map_characters(text: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Replace each character of `text` with `func(character, position)`."""
    return array_join(transform(split(text, ""), func), "")


def _seeded_index(position: Column, num_choices: Column) -> Column:
    return pmod(xxhash64("seed", position), num_choices)


def _substitute_character(character: Column, position: Column) -> Column:
    alphabet = coalesce(
        when(col("is_hex") & character.rlike("[a-f]"), "abcdef"),
        *[
            when(character.rlike(pattern), letters)
            for pattern, letters in _ALPHABETS.items()
        ],
        character,
    )
    return substr(
        alphabet, _seeded_index(position, length(alphabet)).cast("int") + 1, lit(1)
    )


def _generate_ip_address(expansion: int) -> Column:
    """Generate an IPv4 surrogate that preserves the number of digits in each octet.

    After repeated collisions, `expansion` widens the range to any valid octet, then beyond 255.
    """

    def generate_octet(original: Column, position: Column) -> Column:
        if expansion:
            return _seeded_index(
                position, lit(256 * max(expansion - _FORMAT_PRESERVING_ATTEMPTS, 1))
            )
        low, high = (
            lit(x)[length(original) - 1] for x in ([1, 10, 100], [10, 100, 255])
        )
        return low + _seeded_index(position, high - low)

    return array_join(
        transform(split("identity", r"\."), generate_octet).cast("array<string>"), "."
    )


def _luhn_check_digit(digits: Column) -> Column:
    def apply_weight(digit: Column, position: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(position % 2 == 0, doubled).otherwise(digit).cast("int")

    terms = transform(split(reverse(digits), ""), apply_weight)
    return pmod(-aggregate(terms, lit(0), lambda acc, x: acc + x), lit(10)).cast(
        "string"
    )


def _build_iban(country: Column, account: Column) -> Column:
    def update_mod97(remainder: Column, symbol: Column) -> Column:
        value = conv(symbol, 36, 10)
        return concat(remainder.cast("string"), value).cast("int") % 97

    remainder = aggregate(
        split(concat(account, country, lit("00")), ""), lit(0), update_mod97
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)


def _apply_mention_format() -> Column:
    """Format the surrogate to match the separators or letter case of the original mention."""
    value = col("value")
    surrogate = col("surrogate")

    def restore_separators(character: Column, position: Column) -> Column:
        symbol_position = length(
            regexp_replace(left(value, position + 1), _SEPARATOR, "")
        )
        symbol = upper(substr(surrogate, symbol_position, lit(1)))
        return when(character.rlike(_SEPARATOR), character).otherwise(symbol)

    def restore_case(character: Column, original: Column) -> Column:
        return when(original != lower(original), upper(character)).otherwise(character)

    with_separators = concat(
        _map_characters(value, restore_separators),
        substr(surrogate, length("identity") + 1),
    )
    with_case = array_join(
        zip_with(split(surrogate, ""), split(value, ""), restore_case), ""
    )
    return when(col("kind").isin(*_KINDS_WITH_SEPARATORS), with_separators).otherwise(
        with_case
    )
