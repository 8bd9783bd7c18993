"""Detect the licence of every file in a directory tree using only Spark SQL.

Licence files, along with the headers and other legal passages of all files, are converted to sparse TF-IDF vectors
stored as (term, weight) rows. Joining on the term gives their cosine similarity to each template. A file that declares
no licence inherits from the nearest ancestor folder with a licence file, found by joining on folder paths.
"""

import json
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    broadcast,
    col,
    concat,
    contains,
    desc,
    explode,
    expr,
    flatten,
    from_json,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    sqrt,
    transform,
    when,
)

from spanlens.functions.sql import columns
from spanlens.llm.corpus import settle, select_text_rows, unnest_carried_columns
from spanlens.llm.licence_templates import (
    BASE_LICENCES,
    PROPRIETARY,
    TEMPLATES,
    LicenceTemplate,
)
from spanlens.operators.joins import lookup_join, union_all
from spanlens.operators.ordered import top_per_group

# A declared licence that matches no template. Like any other licence, it overrides those of ancestor folders.
UNKNOWN = "NOASSERTION"

# A usage restriction such as "for non-commercial use only". Too short to affect cosine similarity, so matched by regex.
RESTRICTED = "LicenseRef-Restricted"

# Matches lowercased licence file names, such as LICENSE, COPYING.txt, licence-mit.md, MIT-LICENSE and LICENSE.APACHE2.
_FAMILY_PATTERN = r"(apache|artistic|boost|bsd|cc0|cc-by[-a-z]*|epl|[al]?gpl|isc|mit|mpl|ofl|psf|zlib)([-_]?v?[\d.]*\d)?"
LICENCE_FILE_PATTERN = (
    rf"^({_FAMILY_PATTERN}[-_.])?(un)?(licen[cs]e|copying|copyright)([-_][^.]*(\.\d+)*|\d)?"
    rf"(\.({_FAMILY_PATTERN}|lesser|lib))?(\.(txt|md|rst))?$"
)

# Substrings that mark a sentence as legal text.
LICENCE_KEYWORDS = (
    "licen",
    "copyright",
    "rights reserved",
    "permission",
    "distribut",
    "warrant",
    "liab",
    "damage",
    "cc by",
    "released under",
    "commercial",
    "creative commons",
)

# Maximum number of other sentences between two legal sentences of the same passage.
MAX_GAP = 4

# Minimum number of terms a passage must share with its template to count as quoting a licence rather than naming it.
MIN_QUOTED_TERMS = 20

# Matches a lowercased licence name and version on their own lines, optionally followed by a date.
_TITLE_PATTERN = r"(?m)^[^\w\r\n]*+((?:\p{L}++ ++){1,4}licen[cs]e\W++version [\d.]++(?:, [\w ]++)?)[^\w\r\n]*+$"

# Matches an SPDX tag, whose expression may combine several identifiers.
_SPDX_ID_PATTERN = r"\(*+[A-Za-z\d](?:[-.:]?+[A-Za-z\d+])*+\)*+"
_SPDX_TAG_PATTERN = rf"(?i)SPDX-License-Identifier:\h*+({_SPDX_ID_PATTERN}(?:\h++(?:AND|OR|WITH)\h++{_SPDX_ID_PATTERN})*+)"

# Patterns for lowercased text that declares a licence or refers to a licence file for the terms.
_DECLARATION_PATTERN = (
    r"\blicen[cs]ed\W++(to\W++you\W++)?under\b|spdx-license-identifier|permission\W++is\W++hereby\W++granted"
    r"|redistribution\W++and\W++use|permission\W++(is\W++granted\W++)?to\W++(use\W++copy|copy|anyone)\b"
    r"|\b((released|distributed|available|provided|published)\W++under|(under|subject\W++to)\W++the\W++terms"
    r"|governed\W++by)(\W++\w++){0,10}?\W++((un)?licen[cs]e|[al]?gpl|cc\W++by)"
)
_FILE_REFERENCE_PATTERN = (
    r"\b(licen[cs]e|copying)(\.\w++)?\W++file\b|\b(the|accompanying|see)\W++file\W++(licen[cs]e|copying)\b"
    r"|\bsee\W++(licen[cs]e|copying)\b|-style\W++licen[cs]e"
)
_PURPOSE_PATTERN = (
    r"(non\W?commercial|research|academic|educational|evaluation)\W++(use|purposes?)"
)
_RESTRICTION_PATTERN = (
    rf"commons\W++clause|for\W++good\W++not\W++evil|{_PURPOSE_PATTERN}\W++only|\b(only|solely)\W++for\W++{_PURPOSE_PATTERN}"
    r"|\bnot\W++((to\W++)?be\W++used\W++)?for\W++(any\W++)?commercial\W++(use|purposes?)"
    r"|\bcommercial\W++use\W++(is\W++)?(strictly\W++)?(prohibited|forbidden|not\W++(permitted|allowed))"
)

# Matches a copyright statement up to the licence terms. Holder names have a high IDF and would dominate the vector.
_COPYRIGHT_HOLDERS_PATTERN = (
    r"(?:copyright\h*+(?:\(c\)|©|\d{4})|(?:\(c\)|©)\h*+\d{4})"
    rf"(?:(?!\b(?:all rights|licen|released|permission|(?:re)?distribut|(?:{_FAMILY_PATTERN}|gnu|cc|this)\b)).){{0,200}}+"
)

# Matches the boundary between two licences: at a copyright statement, before a grant or after a disclaimer.
_PASSAGE_BOUNDARY_PATTERN = (
    rf"{_COPYRIGHT_HOLDERS_PATTERN}|(?=permission is hereby granted|redistribution and use|this \w++ is free software)"
    r"|\.(?<=damage\.|in\sthe\ssoftware\.)"
)

# Matches a negated licence mention, such as "no longer licensed under ...".
_NEGATION_PATTERN = r"\b(not|never|no\W++longer|formerly|previously)\W++(licen[cs]ed|released|available)\W++under\b[^\n.;]*+"

# Notices use "library" and "program" interchangeably, so "library" is only significant within a licence name.
_GENERIC_LIBRARY_PATTERN = r"library(?!\W++(general|gpl)\b)"

_EXTRACT_TERMS_EXPR = r"regexp_extract_all({}, r'\p{{L}}+|\d+(?:\.\d+)?', 0)"
_RESULT_COLUMNS = ("path", "licence", "origin", "similarity", "declared_in")


def scan(
    files: DataFrame,
    templates: Sequence[LicenceTemplate] = TEMPLATES,
    least_similarity: float = 0.75,
    cues: Sequence[str] = LICENCE_KEYWORDS,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each file's ``licence``, its ``origin``, the cosine ``similarity`` of the match and the path it is
    ``declared_in``. The input must have ``path`` and ``text`` columns.

    ``origin`` is ``licence_file``, ``header`` (a passage anywhere in any other file), ``inherited``, or ``none``, in
    which case the other results are null.

    Candidate passages are the sentences containing one of the ``cues``, runs of those sentences, and the
    single-licence segments of each run. Licence files also contribute their full text, their opening and their first
    title, wherever it appears. Each passage is matched to its most similar template, provided the similarity is at
    least ``least_similarity``. Copyright holder names and negated licence mentions are ignored.

    The primary match is the most similar among the full text, opening and title, falling back to the match with the
    most shared terms. Ties are broken by licence name. SPDX tags bypass matching: they replace the primary match and
    are reported verbatim. Any additional licences that the file quotes or declares are combined with ``AND``, sorted
    by name, as is ``RESTRICTED`` if the file has a usage restriction.

    A licence file with no match, even an empty one, is ``UNKNOWN``. So is any other file that declares an unmatched
    licence, unless it refers to a licence file and there is one to inherit from. A bare "All rights reserved" applies
    only if the file neither declares nor refers to a licence. Multiple licence files in one folder are combined with
    ``AND`` when inherited.

    Paths may use forward slashes or backslashes. A row with a null path inherits nothing, and a null text declares
    nothing. Duplicate rows each get the same result.
    """
    parsed_files = settle(_extract_passages(files, cues, carry))
    with_notice = parsed_files.filter("notice IS NOT NULL")
    notices = with_notice.select("notice", "passages").distinct()
    matches = _find_best_matches(
        _build_term_vectors(notices, templates, files, parsed_files.count()),
        least_similarity,
    )
    resolved = settle(
        _resolve_declared_licences(
            lookup_join(with_notice.drop("passages"), matches, ["notice"], "left")
        )
    )

    undeclared = union_all(
        parsed_files.filter("notice IS NULL").drop("passages"),
        resolved.filter("licence IS NULL"),
    )
    undeclared = undeclared.drop("licences", "licence", "similarity")
    inherited = lookup_join(
        undeclared,
        _find_nearest_declarations(undeclared, resolved.filter("is_licence_file")),
        ["folder"],
        "left",
    )
    has_dangling_reference = "licence IS NULL AND refers"
    inherited_cols = {
        "origin": expr(
            "CASE WHEN licence IS NOT NULL THEN 'inherited' WHEN refers THEN 'header' ELSE 'none' END"
        ),
        "licence": expr(f"if({has_dangling_reference}, '{UNKNOWN}', licence)"),
        "declared_in": expr(f"if({has_dangling_reference}, path, declared_in)"),
    }
    declared_cols = columns(
        origin="if(is_licence_file, 'licence_file', 'header')", declared_in="path"
    )
    declared = resolved.filter("licence IS NOT NULL").select("*", *declared_cols)
    return unnest_carried_columns(
        union_all(declared, inherited.withColumns(inherited_cols)), _RESULT_COLUMNS
    )


def _resolve_declared_licences(matched: DataFrame) -> DataFrame:
    """Add each file's own licences as a ``licences`` array and a combined ``licence``, which is null if it inherits."""
    match_applies = f"licence != '{PROPRIETARY}' OR NOT (declares OR refers)"
    is_unknown = "is_licence_file OR declares AND NOT refers"
    primary = f"coalesce(if({match_applies}, licence, NULL), if({is_unknown}, '{UNKNOWN}', NULL))"
    untagged = "filter(coalesce(further, array()), each -> NOT array_contains(split(tagged, ' '), each))"
    candidates = expr(
        f"array_compact(array_union(if(size(tags) > 0, tags, array({primary})), {untagged}))"
    )
    base_licences = array(
        *[
            when(array_contains("named", name), base)
            for name, base in BASE_LICENCES.items()
        ]
    )
    restriction = f"if(has_rider AND NOT exists(named, each -> contains(each, '-NC')), array('{RESTRICTED}'), array())"
    return (
        matched.withColumn(
            "tagged",
            regexp_replace(array_join("tags", " "), "[()+]|-only|-or-later", ""),
        )
        .withColumn("named", candidates)
        .withColumn(
            "licences", concat(array_except("named", base_licences), expr(restriction))
        )
        .withColumn(
            "similarity",
            expr(
                f"CASE WHEN size(tags) > 0 THEN 1D WHEN {match_applies} THEN similarity END"
            ),
        )
        .withColumn("licence", expr(_join_licences_sql("licences")))
        .drop("tagged", "named", "further")
    )


def _join_licences_sql(licences: str) -> str:
    """Return SQL that joins a licence array with ``AND``, parenthesising ``OR`` expressions. An empty array gives null."""
    needs_parens = "each ILIKE '% or %' AND each NOT RLIKE '^[(][^()]*[)]$'"
    add_parens = f"each -> if(size({licences}) > 1 AND {needs_parens}, concat('(', each, ')'), each)"
    return f"if(size({licences}) > 0, array_join(transform(sort_array({licences}), {add_parens}), ' AND '), NULL)"


def _extract_passages(
    files: DataFrame, cues: Sequence[str], carry: Sequence[str]
) -> DataFrame:
    """Extract each file's ``folder``, its legal ``passages`` and their hash, ``notice`` (null if there are none).

    The first three passages are the full text, opening and title of a licence file, and are empty for other files.
    Also adds the SPDX ``tags`` and the flags ``declares`` (declares a licence), ``refers`` (refers to a licence file)
    and ``has_rider`` (has a usage restriction).
    """

    def contains_keyword(text: Column) -> Column:
        return reduce(
            or_, [contains(text, lit(keyword)) for keyword in cues], lit(False)
        )

    path_parts = r"filter(split(string(path), r'[/\\]'), name -> name NOT IN ('', '.'))"
    lower_text = "lower(coalesce(string(text), ''))"
    rows = select_text_rows(
        files,
        carry,
        text=lower_text,
        original="string(text)",
        path="string(path)",
        names=path_parts,
    )
    legal_text = col("legal")
    tags = when(
        legal_text.contains("spdx-"),
        regexp_extract_all("original", lit(_SPDX_TAG_PATTERN), 1),
    ).otherwise(array())
    flag_patterns = {
        "declares": _DECLARATION_PATTERN,
        "refers": _FILE_REFERENCE_PATTERN,
        "has_rider": _RESTRICTION_PATTERN,
    }
    sentences = F.filter(
        split("text", r"\n|(?<=\p{L}{2}[.!?]|\d[.!?])\s"),
        lambda sentence: sentence.rlike(r"[\p{L}\d]"),
    )
    legal_positions = array_compact(
        transform(
            "sentences", lambda sentence, i: when(contains_keyword(sentence), i + 1)
        )
    )
    runs = rf"""zip_with(
        filter(marks, (mark, i) -> coalesce(mark - get(marks, i - 1) > {MAX_GAP + 1}, true)),
        filter(marks, (mark, i) -> coalesce(get(marks, i + 1) - mark > {MAX_GAP + 1}, true)),
        (first, last) -> array_join(slice(sentences, first, last - first + 1), '\n'))"""
    segments = flatten(
        transform("runs", lambda run: split(run, _PASSAGE_BOUNDARY_PATTERN))
    )
    file_passages = array(
        "text",
        array_join(F.slice("sentences", 1, 2), "\n"),
        regexp_extract("text", _TITLE_PATTERN, 1),
    )
    leading_passages = when(col("is_licence_file"), file_passages).otherwise(
        lit(["", "", ""])
    )
    passages = array_distinct(
        concat("runs", segments, expr("transform(marks, mark -> sentences[mark - 1])"))
    )
    return (
        rows.withColumn(
            "is_licence_file",
            expr("lower(coalesce(try_element_at(names, -1), ''))").rlike(
                LICENCE_FILE_PATTERN
            ),
        )
        .withColumn(
            "sentences",
            when(contains_keyword(col("text")), sentences).otherwise(array()),
        )
        .withColumn("marks", legal_positions)
        .withColumn("runs", expr(runs))
        .withColumn("passages", concat(leading_passages, passages))
        .withColumn("legal", array_join("passages", "\n"))
        .withColumns(
            {"tags": array_distinct(tags)}
            | {
                name: legal_text.rlike(pattern)
                for name, pattern in flag_patterns.items()
            }
        )
        .withColumn(
            "notice",
            expr(
                "if(is_licence_file OR size(marks) > 0, md5(to_json(passages)), NULL)"
            ),
        )
        .withColumn(
            "folder",
            expr("array_join(slice(names, 1, greatest(size(names) - 1, 0)), '/')"),
        )
        .drop(
            "doc_id",
            "text_hash",
            "text",
            "original",
            "names",
            "sentences",
            "marks",
            "runs",
            "legal",
        )
    )


def _build_term_vectors(
    notices: DataFrame,
    templates: Sequence[LicenceTemplate],
    files: DataFrame,
    n_files: int,
) -> DataFrame:
    """Build L2-normalised TF-IDF vectors for passages and templates, one ``weight`` per ``notice``, ``number`` and ``term``.

    Template rows have a null ``notice`` and carry the ``LicenceTemplate`` fields instead. Document frequency is
    computed over the full text of all files.
    """
    passages = notices.select("notice", posexplode("passages").alias("number", "text"))
    vector_cols = ["notice", "number", "declares", "licence", "key_terms", "veto_terms"]
    term_counts = (
        union_all(passages, _templates_to_df(files.sparkSession, templates))
        .withColumn("declares", col("text").rlike(_DECLARATION_PATTERN))
        .withColumn(
            "text",
            regexp_replace(
                "text", f"{_COPYRIGHT_HOLDERS_PATTERN}|{_NEGATION_PATTERN}", " "
            ),
        )
        .withColumn("text", regexp_replace("text", _GENERIC_LIBRARY_PATTERN, "program"))
        .select(
            *vector_cols,
            *columns(term=f"explode({_EXTRACT_TERMS_EXPR.format('text')})"),
        )
        .groupBy(*vector_cols, "term")
        .count()
    )
    file_terms = files.select(
        *columns(
            term=f"explode(array_distinct({_EXTRACT_TERMS_EXPR.format('lower(string(text))')}))"
        )
    )
    doc_freq = file_terms.groupBy("term").agg(*columns(n_files="count(*)"))
    weight = expr(
        f"(1 + ln(count)) * (1 + ln({n_files + 1} / (1 + coalesce(n_files, 0))))"
    )
    norm = sqrt(F.sum(weight * weight).over(Window.partitionBy("notice", "number")))
    return settle(
        lookup_join(term_counts, doc_freq, ["term"], "left").select(
            *vector_cols, "term", (weight / norm).alias("weight")
        )
    )


def _templates_to_df(
    spark: SparkSession, templates: Sequence[LicenceTemplate]
) -> DataFrame:
    templates_json = lit(json.dumps([template._asdict() for template in templates]))
    records = from_json(
        templates_json,
        f"array<struct<{', '.join(f'{field}: string' for field in LicenceTemplate._fields)}>>",
    )
    indexed = spark.range(1, numPartitions=1).select(
        posexplode(records).alias("number", "template")
    )
    term_exprs = {
        name: f"array_distinct({_EXTRACT_TERMS_EXPR.format(f'lower({name})')})"
        for name in ("key_terms", "veto_terms")
    }
    return indexed.select("number", "template.*").select(
        "number", "licence", *columns(text="lower(text)", **term_exprs)
    )


def _find_best_matches(vectors: DataFrame, least_similarity: float) -> DataFrame:
    """Return each matched ``notice`` with its primary ``licence``, its ``similarity`` and any ``further`` licences."""
    template_terms = vectors.filter("notice IS NULL")
    veto_terms = template_terms.withColumns(
        {"term": explode("veto_terms"), "weight": lit(0.0)}
    ).distinct()
    constraint_cols = columns(
        is_key="array_contains(key_terms, term)",
        is_veto="weight = 0",
        n_keys="size(key_terms)",
    )
    template_cols = [
        "term",
        "licence",
        *columns(template="number", template_weight="weight"),
        *constraint_cols,
    ]
    match_aggs = columns(
        n="count(*)", n_found="count_if(is_key)", is_vetoed="bool_or(is_veto)"
    )
    passages = (
        vectors.filter("notice IS NOT NULL")
        .drop("licence", "key_terms", "veto_terms")
        .repartition("notice")
    )
    # The templates are safe to broadcast: they are passed as an argument and do not grow with the number of files.
    similarities = (
        passages.join(
            broadcast(template_terms.union(veto_terms).select(*template_cols)), "term"
        )
        .groupBy("notice", "number", "declares", "template", "licence", "n_keys")
        .agg(
            *columns(similarity="round(sum(weight * template_weight), 6)"), *match_aggs
        )
        .filter(
            f"n_found = n_keys AND NOT is_vetoed AND similarity >= {least_similarity:f}"
        )
    )
    best_per_passage = top_per_group(
        similarities,
        ["notice", "number"],
        [desc("similarity"), desc("n"), "licence"],
        1,
    )
    file_similarity_desc = expr("if(number < 3, similarity, NULL)").desc_nulls_last()
    order_by = [
        col("licence") == PROPRIETARY,
        file_similarity_desc,
        desc("n"),
        desc("similarity"),
        "licence",
    ]
    notice_window = Window.partitionBy("notice")
    is_declared_or_quoted = (
        f"licence != '{PROPRIETARY}' AND (declares OR n >= {MIN_QUOTED_TERMS})"
    )
    matches = best_per_passage.withColumn(
        "further",
        expr(f"collect_set(if({is_declared_or_quoted}, licence, NULL))").over(
            notice_window
        ),
    )
    return top_per_group(matches, ["notice"], order_by, 1).select(
        "notice", "licence", "similarity", "further"
    )


def _find_nearest_declarations(files: DataFrame, licence_files: DataFrame) -> DataFrame:
    """Return the licence of each ``folder``, taken from its own licence files or those of its nearest ancestor."""
    folder_licences = licence_files.groupBy(col("folder").alias("ancestor")).agg(
        *columns(
            licences="array_distinct(flatten(collect_set(licences)))",
            similarity="min(similarity)",
            declared_in="min(path)",
        )
    )
    ancestors = "transform(sequence(0, size(split(folder, '/'))), depth -> substring_index(folder, '/', depth))"
    folder_ancestors = (
        files.select("folder")
        .distinct()
        .selectExpr("folder", f"posexplode({ancestors}) AS (depth, ancestor)")
    )
    nearest = top_per_group(
        lookup_join(folder_ancestors, folder_licences, ["ancestor"]),
        ["folder"],
        [desc("depth")],
        1,
    )
    return nearest.select(
        "folder",
        *columns(licence=_join_licences_sql("licences")),
        "similarity",
        "declared_in",
    )
