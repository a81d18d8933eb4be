"""Detect licences by hashing their canonical text, using only native Spark expressions.

Normalisation ignores case, punctuation, whitespace, list markers, copyright statements, holder
names and spelling variants. All other words are significant, so merely mentioning a licence in
prose is not a match. Licences embedded in longer texts are matched on all their sentence digests.
"""

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_distinct,
    explode,
    expr,
    from_json,
    get,
    inline,
    isnotnull,
    length,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    right,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillwatch.functions.evaluation import once
from tillwatch.llm.licence_texts import (
    LICENCES,
    NOTICE_PARTS,
    ALL_RIGHTS_RESERVED,
    LICENCE_TEXTS,
    licence_files,
)
from tillwatch.operators.lookup import Lookup
from tillwatch.session import checkpoint

ALL_RIGHTS_RESERVED_ID = "LicenseRef-All-Rights-Reserved"
LICENCE_CATEGORIES = ("permissive", "copyleft", "restricted")

# Equivalent spellings in licence texts, as stems: variant -> canonical form.
EQUIVALENT_WORDS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https:": "http:",
    "judgement": "judgment",
    "labelled": "labeled",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Phrases that precede and follow a copyright holder's name in a licence.
HOLDER_DELIMITERS = (
    ("neither the name of", "nor the names"),
    ("is provided by", "as is"),
    ("as is and", "disclaims all"),
    ("in no event shall", "be liable"),
)

# Minimum alphanumeric length to count as a licence text rather than a notice that names one.
MIN_TEXT_LENGTH = 150
# Sentences are joined on a suffix of this length, as preceding text may merge into their start.
_SUFFIX_LENGTH = 12
_TEXT_KEY = ["doc_id", "digest"]

# A copyright statement ends at the end of the line, or at a grant or reservation of rights.
_STATEMENT_END = (
    r"(?=\n|\z|\b(?i:all rights|permission|redistribution|licen[cs]ed|released|distributed|spdx"
    r"|this (?:file|program|project|software|source|work))\b)"
)
_LINE_START = r"\n[^\p{L}\p{N}\n©]*+"
_COPYRIGHT_MARK = (
    r"(?:copyright[ \t:]*+(?:\(c\)|[©<\[{]|[0-9]{4})|©|c\)[ \t]*+[0-9]{4})"
)
_LIST_MARKER = r"(?:[0-9]{1,2}|[a-z]|[ivx]{2,4})[.)][ \t]++(?=[^\s0-9])"
_LINE_PREFIX = (
    rf"{_LINE_START}(?:{_COPYRIGHT_MARK}[^\n]*?{_STATEMENT_END}|{_LIST_MARKER})"
)
# With no year or symbol, only a capitalised name distinguishes a statement from a wrapped sentence.
_HOLDER_NAME = r"(?: by)?(?: the)?(?: +\p{Lu}\S*+(?: (?:of the|of|and|&))?){1,8}?"
_UNMARKED_STATEMENT = (
    rf"{_LINE_START}Copyright:?{_HOLDER_NAME}[ \t\r*/]*+{_STATEMENT_END}"
)


def _strip_copyright_holders(text: Column) -> Column:
    stripped = text
    for before, after in HOLDER_DELIMITERS:
        pattern = rf"(?s)({before})\W.{{1,160}}?\W(?={after}\b)".replace(" ", r"\W+")
        stripped = regexp_replace(stripped, pattern, "$1 ")
    return when(text.contains("warrant"), stripped).otherwise(text)


def _with_canonical_lines(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Select ``keep_cols`` and ``lines``, the canonical form of ``text``.

    The canonical form contains only letters, digits, full stops and newlines.
    """
    text = regexp_replace(concat_ws("", lit("\n"), "text"), _UNMARKED_STATEMENT, "\n")
    lowered = once(regexp_replace(lower(text), _LINE_PREFIX, "\n"))
    lines = _strip_copyright_holders(col("lowered"))
    for variant, standard in EQUIVALENT_WORDS.items():
        lines = replace(lines, lit(variant), lit(standard))
    canonical = once(regexp_replace(lines, r"[^a-z.\p{L}\p{N}\n]++", ""))
    return df.select(*keep_cols, lowered.alias("lowered")).select(
        *keep_cols, canonical.alias("lines")
    )


def _remove_characters(lines: Column, *characters: str) -> Column:
    return reduce(replace, map(lit, characters), lines)


def _digest(lines: Column) -> Column:
    return sha2(_remove_characters(lines, "\n", "."), 256)


def _split_sentences(lines: Column) -> Column:
    return array_remove(split(_remove_characters(lines, "\n"), r"\."), "")


def _licence_aliases(licence: str) -> list[str]:
    """Return a licence's aliases, such as "GPL v3" or "Apache License, Version 2.0"."""
    _, version, names = LICENCES[licence]
    numbers = sorted({version, version.removesuffix(".0")})
    versions = [
        f"{prefix} {number}"
        for prefix in ("", "v", "version")
        for number in numbers
        if number
    ]
    return [
        template.format(name, number)
        for template in (
            "{} {}",
            "{} License {}",
            "{} {} License",
            "{} {} International License",
        )
        for name in names
        for number in versions or [""]
    ]


def _build_text_variants(
    spark: SparkSession, entries: list[tuple[str, list[str], list[str]]]
) -> DataFrame:
    """Return one row for every combination of prefix and body in each entry."""
    records = [
        {
            "licence": licence,
            "terms": LICENCES[licence][0],
            "openings": prefixes,
            "bodies": bodies,
        }
        for licence, prefixes, bodies in entries
    ]
    fields = (
        "licence: string, terms: string, openings: array<string>, bodies: array<string>"
    )
    return (
        spark.range(0, 1, 1, 1)
        .select(inline(from_json(lit(json.dumps(records)), f"array<struct<{fields}>>")))
        .select("licence", "terms", "bodies", explode("openings").alias("opening"))
        .select("licence", "terms", "opening", explode("bodies").alias("body"))
        .select("licence", "terms", concat_ws(" ", "opening", "body").alias("text"))
    )


def known_licences(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue: ``licence``, ``terms`` and ``text`` for each text variant."""
    prefixes = [""]
    for choices in NOTICE_PARTS:
        prefixes = [f"{prefix} {choice}" for prefix in prefixes for choice in choices]
    entries = []
    for licence, (_, _, names) in LICENCES.items():
        entries.append((licence, [*prefixes, "License:"], _licence_aliases(licence)))
        spdx_ids = [licence + suffix for suffix in ("", "-only", "-or-later")]
        entries.append(
            (licence, ["SPDX-License-Identifier:"], spdx_ids if names else [])
        )
    for licence, text in LICENCE_TEXTS:
        templates = ("{0} License", "The {0} License", "The {0} License ({0})")
        titles = [
            "",
            *(
                template.format(name)
                for template in templates
                for name in LICENCES[licence][2]
            ),
        ]
        entries.append(
            (
                licence,
                [*titles, *(f"{title} {ALL_RIGHTS_RESERVED}" for title in titles)],
                [text],
            )
        )
    entries += [
        (licence, ["", f"{ALL_RIGHTS_RESERVED}\n"], [text])
        for licence, text in licence_files()
    ]
    return _build_text_variants(spark, entries)


def _match_text_parts(texts: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Look up ``licence`` and ``terms`` by the digest of each full text, paragraph and line.

    The ``whole`` column flags rows that represent the full text.
    """
    licence_digests = catalogue.select(
        _digest(col("lines")).alias("part"), "licence", "terms"
    ).distinct()
    lines = _remove_characters(col("lines"), ".")
    paragraphs = when(lines.contains("\n\n"), split(lines, "\n\n")).otherwise(array())
    parts = transform(array_remove(concat(paragraphs, split(lines, "\n")), ""), _digest)
    digests = texts.select(*_TEXT_KEY, parts.alias("parts")).select(
        *_TEXT_KEY, explode(array_union(array("digest"), "parts")).alias("part")
    )
    matched = Lookup(licence_digests, ["part"]).attach(digests)
    return matched.selectExpr(*_TEXT_KEY, "licence", "terms", "part = digest AS whole")


def _match_sentence_sequences(texts: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Match each text to the licences whose sentences all appear in it consecutively."""
    lines = col("lines")
    sentence = col("sentence")
    suffix_hash = xxhash64(right(sentence, lit(_SUFFIX_LENGTH))).alias("ending")
    licence_sentences = (
        catalogue.filter(
            length(_remove_characters(lines, "\n", ".")) >= MIN_TEXT_LENGTH
        )
        .select("licence", "terms", _split_sentences(lines).alias("sentences"))
        .distinct()
        .select("*", posexplode("sentences").alias("place", "sentence"))
        .select(
            "licence",
            "terms",
            xxhash64("sentences").alias("wording"),
            size("sentences").alias("needed"),
            "place",
            suffix_hash,
            length(sentence).alias("length"),
            sha2(sentence, 256).alias("expected"),
        )
    )
    doc_sentences = texts.select(
        *_TEXT_KEY, posexplode(_split_sentences(lines)).alias("at", "sentence")
    )
    return (
        Lookup(licence_sentences, ["ending"])
        .attach(doc_sentences.select("*", suffix_hash), "inner")
        .filter("place = 0 OR length(sentence) = length")
        .filter("sha2(right(sentence, length), 256) = expected")
        .groupBy(
            *_TEXT_KEY, "licence", "terms", "wording", "needed", expr("at - place")
        )
        .agg(count_distinct("place").alias("found"))
        .filter("found = needed")
        .selectExpr(*_TEXT_KEY, "licence", "terms", "false AS whole")
    )


def scan_licences(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Match each full ``text``, paragraph, line and sentence sequence against known licences.

    ``catalogue`` has the schema of ``known_licences`` and can be any size. Returns ``doc_id``, the
    ``digest`` of the canonical text, the ``licence`` matching the full text (or null), the sorted
    ``licences`` matching the full text or, failing that, its parts, and their strictest ``terms``.
    "All rights reserved" is reported only when no licence grants any rights.

    Rows are deduplicated by ID (including null) and canonical text. Null or empty texts never
    match, and catalogue rows with no licence or no words are ignored. If two licences share the
    same text, both are listed and ``licence`` is the first by name. Texts are never truncated, and
    other columns are ignored. Only digests are shuffled, unless the catalogue is too large to
    broadcast.
    """
    catalogue = known_licences(docs.sparkSession) if catalogue is None else catalogue
    canonical_catalogue = checkpoint(
        _with_canonical_lines(catalogue, "licence", "terms").filter(
            isnotnull("licence") & col("lines").rlike("[^\n.]")
        )
    )
    digest = once(_digest(col("lines")))
    texts = _with_canonical_lines(docs, "doc_id").withColumn("digest", digest)
    categories = lit(list(LICENCE_CATEGORIES))

    def aggregate_matches(condition: Column) -> Column:
        strictness = F.max(
            when(condition, array_position(categories, col("terms")))
        ).cast("int")
        names = sort_array(collect_set(when(condition, col("licence"))))
        return struct(
            names.alias("licences"), get(categories, strictness - 1).alias("terms")
        )

    matches = (
        _match_text_parts(texts, canonical_catalogue)
        .filter("whole OR licence IS NOT NULL")
        .union(_match_sentence_sequences(texts, canonical_catalogue))
        .groupBy(_TEXT_KEY)
        .agg(
            aggregate_matches(col("whole")).alias("whole"),
            aggregate_matches(col("licence") != ALL_RIGHTS_RESERVED_ID).alias(
                "granted"
            ),
            aggregate_matches(lit(True)).alias("any"),
        )
    )
    by_priority = [
        when(size(f"{kind}.licences") > 0, col(kind)) for kind in ("whole", "granted")
    ]
    best_match = inline(array(coalesce(*by_priority, "any")))
    return matches.select(
        *_TEXT_KEY, get("whole.licences", 0).alias("licence"), best_match
    )
