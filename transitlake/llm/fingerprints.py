"""Merkle trees of documents, from built-in functions alone.

    root -> sections -> paragraphs -> sentences

Every node is a SHA-256 digest of its children, cut to 128 bits below the root. Two roots are equal
exactly if the texts are, and an edit changes only the branch above it. A paragraph is a line. A
section ends at a blank line, before a `#` heading, and after one paragraph in eight, picked by its
digest, so that an insertion does not shift the sections after it.

A null text has the tree of the empty text. The whole text is hashed, without any normalising.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    min_by,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

_DIGEST_DIGITS = 32
_SENTENCE = "[^.!?。！？]++[.!?。！？]*+|[.!?。！？]++"
_SECTION_BOUNDARY_THRESHOLD = "2"


def build_merkle_tree(text: Column) -> Column:
    """A struct of the `root` and its `sections`, each with a `digest` and its `paragraphs`.

    A paragraph has a `digest`, its `line_no` from 0, its `n_chars` and its `sentences`. A sentence
    is written as its digest followed by its length.
    """
    paragraphs = transform(split(coalesce(text, lit("")), "\n"), _build_paragraph_node)
    return _let(
        _let(paragraphs, _build_section_nodes),
        lambda sections: struct(
            _hash_node("root", sections["digest"]).alias("root"),
            sections.alias("sections"),
        ),
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Per row: `doc_id`, the `tree` of its `text`, and that tree's root as its `fingerprint`."""
    trees = docs.select("doc_id", build_merkle_tree(col("text")).alias("tree"))
    return trees.select("doc_id", col("tree.root").alias("fingerprint"), "tree")


def compute_tree_similarity(tree: Column, other: Column) -> Column:
    """The share of two trees' text that lies in leaves they have in common, from 0 to 1.

    A repeated sentence counts once. Only equal roots give 1, so reordering gives slightly less.
    """

    def shared(leaves: Column) -> Column:
        common = _count_characters(array_intersect(leaves[0], leaves[1]))
        return (
            2
            * common
            / (_count_characters(leaves[0]) + _count_characters(leaves[1]) + 1)
        )

    both = array(_get_distinct_leaves(tree), _get_distinct_leaves(other))
    return when(tree["root"] == other["root"], 1.0).otherwise(_let(both, shared))


def locate_edits(before: DataFrame, after: DataFrame) -> DataFrame:
    """The paragraphs in which two results of `fingerprint_documents` differ.

    Per `doc_id` in both, a row for each paragraph that only one version has: its `change`
    (`removed` or `added`), and its `section_no`, `line_no` and `n_chars` in that version. Only
    sections whose digest the other version lacks are opened. A paragraph that only moved is no
    edit.
    """
    old, new = (
        trees.groupBy("doc_id").agg(min_by("tree", "fingerprint").alias(name))
        for trees, name in ((before, "old"), (after, "new"))
    )
    differing = old.join(new, "doc_id").where("old.root != new.root")
    sections = [
        differing.selectExpr(
            "doc_id", f"posexplode({name}.sections) AS (section_no, node)"
        )
        for name in ("old", "new")
    ]
    paragraphs = [
        unmatched.selectExpr("doc_id", "section_no", "explode(paragraphs) AS node")
        for unmatched in _find_unmatched_nodes(*sections)
    ]
    removed, added = (
        unmatched.select(
            "doc_id", lit(change).alias("change"), "section_no", "line_no", "n_chars"
        )
        for unmatched, change in zip(
            _find_unmatched_nodes(*paragraphs), ("removed", "added")
        )
    )
    return removed.union(added)


def _find_unmatched_nodes(
    old: DataFrame, new: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """The nodes of each version whose digest the other one lacks."""
    old, new = (nodes.select("doc_id", "section_no", "node.*") for nodes in (old, new))
    key = ["doc_id", "digest"]
    return old.join(new, key, "left_anti"), new.join(old, key, "left_anti")


def _build_paragraph_node(line: Column, line_no: Column) -> Column:
    def leaf(sentence: Column) -> Column:
        return concat(
            _truncate_digest(sha2(sentence, 256)), length(sentence).cast("string")
        )

    return _let(
        transform(regexp_extract_all(line, lit(_SENTENCE), 0), leaf),
        lambda sentences: struct(
            _truncate_digest(_hash_node("paragraph", sentences)).alias("digest"),
            line_no.alias("line_no"),
            length(line).alias("n_chars"),
            line.startswith("#").alias("is_heading"),
            (btrim(line, lit(" \t\r")) == "").alias("is_blank"),
            sentences.alias("sentences"),
        ),
    )


def _build_section_nodes(paragraphs: Column) -> Column:
    def is_border(at: Column) -> Column:
        last = get(paragraphs, at - 1)
        following = get(paragraphs, at)
        ends = last["is_blank"] | (last["digest"] < _SECTION_BOUNDARY_THRESHOLD)
        return coalesce(ends | following["is_heading"], lit(True))

    def section(start: Column, end: Column) -> Column:
        return _let(
            F.slice(paragraphs, start + 1, end - start),
            lambda own: struct(
                _truncate_digest(_hash_node("section", own["digest"])).alias("digest"),
                own.alias("paragraphs"),
            ),
        )

    def between(borders: Column) -> Column:
        count = size(borders) - 1
        return zip_with(F.slice(borders, 1, count), F.slice(borders, 2, count), section)

    return _let(F.filter(sequence(lit(0), size(paragraphs)), is_border), between)


def _hash_node(level: str, children: Column) -> Column:
    return sha2(concat_ws(" ", lit(level), children), 256)


def _truncate_digest(digest: Column) -> Column:
    return substring(digest, 1, _DIGEST_DIGITS)


def _get_distinct_leaves(tree: Column) -> Column:
    return array_distinct(flatten(flatten(tree["sections"]["paragraphs"])["sentences"]))


def _count_characters(leaves: Column) -> Column:
    def add(total: Column, leaf: Column) -> Column:
        return total + substr(leaf, lit(_DIGEST_DIGITS + 1)).cast("long")

    return aggregate(leaves, lit(0).cast("long"), add)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a `value` that is computed once, however often the body uses it."""
    return transform(array(value), lambda once: body(once))[0]
