"""Detect the license of every file in a set of source trees using only built-in Spark functions.

Headers and license files are matched to templates by cosine similarity of sparse TF-IDF vectors,
computed as a join on terms (word unigrams and bigrams). Passages are deduplicated so that each is
scored once. A file that declares no license inherits from the nearest directory that has one.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwake.functions.columns import bind_once
from cartwake.llm.license_templates import RIGHTS_RESERVED, TEMPLATES, VARIANTS
from cartwake.llm.tables import deduplicate_by_key, settle
from cartwake.storage import fits_broadcast

# SPDX value assigned to a license file that matches no template.
UNKNOWN_LICENSE = "NOASSERTION"

_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/.]*(\.\d+)*)?(\.(md|txt|rst|lesser))?$"
)
_LEGAL_KEYWORDS_PATTERN = (
    r"(?i)licen[cs]|copyright|rights reserved|public domain|redistribution|cc[ -]by"
)
_COMMENT_OR_BLANK = r"^\s*(#|//|/\*|\*|--|;|%|<!--|$)"
_BLOCK_COMMENT_DELIMITERS = (
    (r"/\*", r"\*/"),
    ('"{3}', '"{3}'),
    ("'{3}", "'{3}"),
    ("<!--", "-->"),
)

# Some paragraphs of a notice contain only a permission grant or a warranty disclaimer.
_NOTICE_KEYWORDS_PATTERN = _LEGAL_KEYWORDS_PATTERN + "|permission|warrant"

# A line without letters or digits, such as a bare comment marker, ends a paragraph.
_PARAGRAPH_END = r"\n[^\p{L}\p{N}\n]*+\n"
_SENTENCE_END = r"(?<=[.!?])(?<!\bv\.)\s+"

# Maximum cosine distance at which a passage counts as a verbatim match of a template.
_VERBATIM_MATCH_DISTANCE = 0.05


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    threshold: float = 0.6,
) -> DataFrame:
    """Detect the license of each file from its `doc_id`, `repository`, `path` and `text`.

    Returns `doc_id`, `repository`, `path`, `license`, the cosine `similarity`, the `origin`
    (`header`, `license_file` or `inherited`) and the `license_path` of the declaring file. The last
    four are null if no license applies. `templates` maps each license to its template texts; its
    SPDX tag is added automatically.

    Every comment block, paragraph, run of paragraphs and sentence with license keywords is scored
    as a separate passage, wherever it appears in the file. The file is assigned the best match at
    or above `threshold`, with ties broken by license name. "All rights reserved" often precedes a
    grant of rights, so it is used only if nothing else matches.

    A license file is classified by its full text, unless it contains a verbatim match for one of
    that license's `VARIANTS`. Its title and other passages are the fallback. If nothing matches, it
    is assigned `UNKNOWN_LICENSE` and still overrides licenses in parent directories. If a directory
    has several license files, the best match is used.

    Null text declares no license. Files without a repository or path are excluded from inheritance
    in both directions. Null and duplicate IDs are handled by `deduplicate_by_key`, and other
    columns are ignored.
    """
    files = deduplicate_by_key(files.select("doc_id", "repository", "path", "text"))
    is_license_file = F.coalesce(
        F.col("path").rlike(_LICENSE_FILE_PATTERN), F.lit(False)
    )
    parsed_files = settle(
        files.select(
            "doc_id",
            "repository",
            "path",
            _get_parent_directories(F.col("path")).alias("directory"),
            is_license_file.alias("is_license_file"),
            _extract_passages(F.col("text"), is_license_file).alias("passages"),
        )
    )
    passages = parsed_files.select(
        "*", F.posexplode("passages").alias("place", "passage")
    ).select(
        "doc_id",
        "passage",
        F.sha2("passage", 256).alias("key"),
        (F.col("is_license_file") & (F.col("place") == 0)).alias("is_whole"),
    )
    # Partitioning by key alone keeps a passage's terms in one task and avoids an extra shuffle.
    unique_passages = passages.select("key", "passage").dropDuplicates(["key"])
    matches = _match_templates(unique_passages, templates, threshold)
    file_matches = (
        passages.join(matches, "key")
        .groupBy("doc_id")
        .agg(_select_license_match().alias("match"))
    )

    license_id = F.coalesce(
        "match.license", F.when(F.col("is_license_file"), UNKNOWN_LICENSE)
    )
    declared_license = F.struct(
        F.coalesce("match.distance", F.lit(1.0)).alias("distance"),
        license_id.alias("license"),
        F.col("path").alias("license_path"),
    )
    file_licenses = settle(
        parsed_files.join(file_matches, "doc_id", "left")
        .withColumn("own", F.when(license_id.isNotNull(), declared_license))
        .drop("passages", "match")
    )
    origin = (
        F.when(F.col("is_license_file"), "license_file")
        .when(F.col("own").isNotNull(), "header")
        .when(F.col("inherited").isNotNull(), "inherited")
    )
    effective_license = F.coalesce("own", "inherited")
    return file_licenses.join(
        _inherited(file_licenses), ["repository", "directory"], "left"
    ).select(
        "doc_id",
        "repository",
        "path",
        effective_license["license"].alias("license"),
        F.round(1 - effective_license["distance"], 6).alias("similarity"),
        origin.alias("origin"),
        effective_license["license_path"].alias("license_path"),
    )


def _get_parent_directories(path: Column) -> Column:
    """Return the directory components of a path, or an empty array for a top-level file."""
    parts = F.filter(F.split(path, "/"), lambda part: ~part.isin("", "."))
    return bind_once(
        parts, lambda parts: F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0)))
    )


def _extract_passages(text: Column, is_license_file: Column) -> Column:
    """Extract passages with legal keywords, preceded by the full text and title for license files."""
    paragraphs = F.split(text, _PARAGRAPH_END)
    block_patterns = (
        F.lit(rf"(?s){start}.*?(?:{end}|\z)")
        for start, end in _BLOCK_COMMENT_DELIMITERS
    )
    candidates = F.concat(
        *(F.regexp_extract_all(text, pattern, 0) for pattern in block_patterns),
        _runs(F.split(text, "\n"), _COMMENT_OR_BLANK),
        _runs(paragraphs, _NOTICE_KEYWORDS_PATTERN),
        paragraphs,
        # A sentence may span several lines, or end at a line break without a period.
        F.split(text, f"{_SENTENCE_END}|{_PARAGRAPH_END}"),
        F.split(text, rf"{_SENTENCE_END}|\n"),
    )
    legal_passages = F.when(
        text.rlike(_LEGAL_KEYWORDS_PATTERN),
        F.filter(candidates, lambda x: x.rlike(_LEGAL_KEYWORDS_PATTERN)),
    )
    title = F.split(F.regexp_replace(text, r"^\s+", ""), r"\n[ \t\r]*\n", 2)[0]
    text_and_title = F.when(is_license_file & text.isNotNull(), F.array(text, title))
    return F.array_distinct(
        F.concat(
            F.coalesce(text_and_title, F.array()), F.coalesce(legal_passages, F.array())
        )
    )


def _runs(segments: Column, pattern: str) -> Column:
    """Concatenate each run of consecutive segments matching `pattern` into one string."""

    def mask_unmatched(segment: Column) -> Column:
        return F.when(
            segment.rlike(pattern), F.translate(segment, "\f", " ")
        ).otherwise("\f")

    return F.split(
        F.array_join(F.transform(segments, mask_unmatched), "\n"), r"\n?\f[\f\n]*"
    )


def _compute_term_frequencies(passages: DataFrame) -> DataFrame:
    """Return (key, term, tf) with log-scaled counts. A number such as 2.0 is a single token."""

    def append_bigrams(words: Column) -> Column:
        bigrams = F.transform(
            words, lambda x, i: F.concat(x, F.lit(" "), F.get(words, i + 1))
        )
        return F.concat(words, F.array_compact(bigrams))

    normalized_text = F.replace(F.lower("passage"), F.lit("licenc"), F.lit("licens"))
    words = F.regexp_extract_all(normalized_text, F.lit(r"\d+\.\d+|\d+|\p{L}+"), 0)
    terms = passages.select(
        "key", F.explode(bind_once(words, append_bigrams)).alias("term")
    )
    return terms.groupBy("key", "term").agg((1 + F.log(F.count("*"))).alias("tf"))


def _build_template_index(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Build an inverted index (term, idf, postings) of L2-normalized template vectors.

    Terms that occur in fewer licenses have higher weights.
    """
    template_structs = [
        F.struct(
            F.struct(F.lit(license_id).alias("license"), F.lit(i).alias("wording")),
            F.lit(text),
        )
        for license_id, texts in templates.items()
        for i, text in enumerate([*texts, f"SPDX-License-Identifier: {license_id}"])
    ]
    one_row = spark.range(1, numPartitions=1)
    passages = one_row.select(F.inline(F.array(*template_structs))).toDF(
        "key", "passage"
    )
    license_count = F.size(
        F.collect_set("key.license").over(Window.partitionBy("term"))
    )
    weight = F.col("tf") * F.col("idf")
    index = settle(
        _compute_term_frequencies(passages)
        .withColumn("idf", 1 + F.log(len(templates) / license_count))
        .withColumn(
            "weight", weight / F.sqrt(F.sum(weight**2).over(Window.partitionBy("key")))
        )
        .groupBy("term", "idf")
        .agg(F.collect_list(F.struct("key.*", "weight")).alias("postings"))
    )
    return (
        F.broadcast(index)
        if fits_broadcast(index.select(F.explode("postings")))
        else index
    )


def _match_templates(
    passages: DataFrame, templates: Mapping[str, Sequence[str]], threshold: float
) -> DataFrame:
    """Return (key, match) with the best cosine `distance` and `license` for each matched passage.

    Out-of-vocabulary terms, such as author names, do not help distinguish licenses, so they get the
    minimum IDF.
    """
    index = _build_template_index(passages.sparkSession, templates)
    tf_idf = F.col("tf") * F.coalesce("idf", F.lit(1.0))
    terms = (
        settle(_compute_term_frequencies(passages))
        .join(index, "term", "left")
        .withColumn("own", tf_idf)
    )
    norms = terms.groupBy("key").agg(F.sqrt(F.sum(F.col("own") ** 2)).alias("norm"))
    distance = F.round(1 - F.col("product") / F.col("norm"), 6).alias("distance")
    return settle(
        terms.select("key", "own", F.inline("postings"))
        .groupBy("key", "license", "wording")
        .agg(F.sum(F.col("own") * F.col("weight")).alias("product"))
        .join(norms, "key")
        .filter(F.col("product") >= threshold * F.col("norm"))
        .groupBy("key")
        .agg(F.min(F.struct(distance, "license")).alias("match"))
    )


def _select_license_match() -> Column:
    """Build an aggregate expression that selects a file's license from its passage matches."""

    def get_best_match(condition: Column) -> Column:
        return F.min(F.when(condition, F.col("match")))

    license_id = F.col("match.license")
    is_verbatim = F.col("match.distance") <= _VERBATIM_MATCH_DISTANCE
    grants_rights = license_id != RIGHTS_RESERVED
    full_text_match = get_best_match(grants_rights & F.col("is_whole"))
    closest_match = get_best_match(grants_rights)
    variant_matches = (
        F.when(
            full_text_match["license"] == base_id,
            get_best_match(is_verbatim & license_id.isin(*variant_ids)),
        )
        for base_id, variant_ids in VARIANTS.items()
    )
    full_text_override = F.when(
        full_text_match["license"] != closest_match["license"], full_text_match
    )
    return F.coalesce(
        *variant_matches, full_text_override, closest_match, F.min("match")
    )


def _inherited(files: DataFrame) -> DataFrame:
    """Return (repository, directory, inherited) from the nearest license file at or above each one.

    Ancestors are resolved once per distinct directory, regardless of how many files it contains.
    """
    directory_licenses = settle(
        files.filter("is_license_file")
        .groupBy("repository", F.col("directory").alias("ancestor"))
        .agg(F.min("own").alias("stated"))
    )
    return settle(
        files.select("repository", "directory")
        .dropna()
        .distinct()
        .withColumn("depth", F.explode(F.sequence(F.lit(0), F.size("directory"))))
        .withColumn("ancestor", F.slice("directory", 1, F.col("depth")))
        .join(directory_licenses, ["repository", "ancestor"])
        .groupBy("repository", "directory")
        .agg(F.max_by("stated", "depth").alias("inherited"))
    )
