"""Fingerprint documents as Merkle trees using only built-in Spark functions.

Each line is a paragraph. Sections use content-defined chunking: a section ends at an empty line or
after a paragraph whose digest meets the boundary condition (one in eight on average), so an
insertion only affects nearby boundaries. The root is the SHA-256 hash of the section digests, and
each section hashes its paragraph digests. Paragraphs also store sentence checksums to measure how
much content is unchanged after an edit.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwake.functions.columns import bind_once
from cartwake.llm.tables import deduplicate_by_key, settle

# The low bits of a sentence's checksum store its length, capped at this value.
_MAX_SENTENCE_LENGTH = 2**16 - 1


def merkle_tree(text: Column | str) -> Column:
    """Build a struct of `root`, `sections` (digest, first, size) and `paragraphs` (digest, sentences).

    Roots are equal if and only if the texts are equal, including whitespace. Null text is treated
    as an empty string, which yields one empty paragraph. Paragraph indices are zero-based.
    """

    def build_tree(paragraphs: Column) -> Column:
        return bind_once(
            _build_section_nodes(paragraphs),
            lambda sections: F.struct(
                _parent_digest("document", sections).alias("root"),
                sections.alias("sections"),
                paragraphs.alias("paragraphs"),
            ),
        )

    return bind_once(
        F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), _build_paragraph_node),
        build_tree,
    )


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Return (doc_id, tree) for every row, including rows with null or duplicate IDs.

    Columns other than `doc_id` and `text` are ignored.
    """
    return documents.select("doc_id", merkle_tree("text").alias("tree"))


def tree_similarity(left: Column, right: Column) -> Column:
    """Compute the text similarity of two Merkle trees, from 0 to 1.

    Returns 1 for equal roots, and otherwise the length-weighted Dice coefficient of their distinct
    sentences. Sentence order is ignored. Returns null if either tree is null.
    """

    def get_distinct_checksums(tree: Column) -> Column:
        return F.array_distinct(F.flatten(tree.paragraphs.sentences))

    def sum_lengths(checksums: Column) -> Column:
        return F.aggregate(
            checksums,
            F.lit(0).cast("long"),
            lambda acc, checksum: acc + checksum.bitwiseAND(_MAX_SENTENCE_LENGTH),
        )

    def compute_dice(checksum_sets: Column) -> Column:
        shared_length = sum_lengths(
            F.array_intersect(checksum_sets[0], checksum_sets[1])
        )
        return (
            2
            * shared_length
            / F.greatest(sum_lengths(F.flatten(checksum_sets)), F.lit(1))
        )

    dice_score = bind_once(
        F.array(get_distinct_checksums(left), get_distinct_checksums(right)),
        compute_dice,
    )
    return F.when(left.root == right.root, 1.0).otherwise(dice_score)


def find_changed_paragraphs(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two versions of each document, returning (doc_id, change, section, paragraph).

    Both inputs come from `fingerprint_documents`. The comparison descends from roots to sections to
    paragraphs, only where digests differ. `change` is `removed` for a paragraph in `before` that is
    missing from the changed sections of `after`, and `added` for the reverse. Paragraphs that only
    moved are not reported. A document present in only one input is reported as entirely removed or
    added. Null and duplicate IDs are handled by `deduplicate_by_key`.
    """
    roots = [
        deduplicate_by_key(
            df.selectExpr("doc_id", "tree", "tree.root AS digest"), content="digest"
        )
        for df in (before, after)
    ]
    sections = [settle(_explode_sections(df)) for df in _find_unmatched_nodes(*roots)]
    removed, added = _find_unmatched_nodes(
        *map(_explode_paragraphs, _find_unmatched_nodes(*sections))
    )
    changes = removed.withColumn("change", F.lit("removed"))
    changes = changes.unionByName(added.withColumn("change", F.lit("added")))
    return changes.select("doc_id", "change", "section", "paragraph")


def _find_unmatched_nodes(left: DataFrame, right: DataFrame) -> list[DataFrame]:
    """Anti-join each side against the other on (doc_id, digest)."""
    join_keys = ["doc_id", "digest"]
    join_pairs = (left, right), (right, left)
    return [
        df.join(other_df.select(join_keys).distinct(), join_keys, "left_anti")
        for df, other_df in join_pairs
    ]


def _explode_sections(trees: DataFrame) -> DataFrame:
    def attach_paragraphs(section: Column, index: Column) -> Column:
        digests = F.slice(
            "tree.paragraphs", section["first"] + 1, section["size"]
        ).digest
        return section.withField("section", index).withField("paragraphs", digests)

    return trees.select(
        "doc_id", F.inline(F.transform("tree.sections", attach_paragraphs))
    )


def _explode_paragraphs(sections: DataFrame) -> DataFrame:
    paragraphs = sections.select(
        "doc_id", "section", "first", F.posexplode("paragraphs")
    )
    return paragraphs.selectExpr(
        "doc_id", "section", "first + pos AS paragraph", "col AS digest"
    )


def _build_paragraph_node(line: Column) -> Column:
    def compute_checksum(sentence: Column) -> Column:
        length = F.least(F.octet_length(sentence), F.lit(_MAX_SENTENCE_LENGTH))
        return F.xxhash64(sentence).bitwiseAND(~_MAX_SENTENCE_LENGTH).bitwiseOR(length)

    checksums = F.transform(F.array_remove(F.split(line, r"\."), ""), compute_checksum)
    return F.struct(
        _digest("paragraph", line).alias("digest"), checksums.alias("sentences")
    )


def _build_section_nodes(paragraphs: Column) -> Column:
    def is_section_end(position: Column) -> Column:
        digest = paragraphs[position - 1].digest
        is_empty = digest == _digest("paragraph", F.lit(""))
        return is_empty | (digest < "2") | (position == F.size(paragraphs))

    def build_section(ends: Column, index: Column) -> Column:
        start = F.coalesce(F.get(ends, index - 1), F.lit(0))
        size = ends[index] - start
        digest = _parent_digest("section", F.slice(paragraphs, start + 1, size))
        return F.struct(
            digest.alias("digest"), start.alias("first"), size.alias("size")
        )

    return bind_once(
        F.filter(F.sequence(F.lit(1), F.size(paragraphs)), is_section_end),
        lambda ends: F.transform(ends, lambda _, index: build_section(ends, index)),
    )


def _parent_digest(level: str, children: Column) -> Column:
    return _digest(level, F.array_join(children.digest, ""))


def _digest(level: str, content: Column) -> Column:
    """Hash `content` with a level prefix so that leaf text cannot collide with an internal node."""
    return F.sha2(F.concat(F.lit(f"{level}:"), content), 256)
