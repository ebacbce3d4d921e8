"""Replace personal data (PII) with keyed surrogates of the same type, using only Spark SQL.

Mentions are extracted from the texts and deduplicated into entities. A candidate surrogate is
derived from the key for each entity, and regenerated if it collides with another surrogate or a
real entity in the corpus. The surrogates are then substituted into the texts. The mapping is
one-to-one: an entity has the same surrogate in every document, and no two entities share one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    asc_nulls_first,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    isnull,
    lit,
    posexplode,
    regexp_extract_all,
    row_number,
    sha2,
    size,
    sort_array,
    split,
    struct,
    unhex,
    when,
    zip_with,
)

from riskloom.llm import surrogates
from riskloom.llm.corpus import select_id_and_text
from riskloom.llm.entities import (
    GIVEN_NAME,
    normalise_mention,
    classify_mention,
    mention_pattern,
    extract_names,
)
from riskloom.operators.lookup import join_lookup
from riskloom.workspace import materialize

EXACT_SHAPE_ATTEMPTS = 6
MAX_ATTEMPTS = 40


def pseudonymize(
    documents: DataFrame,
    key: str | None = None,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pseudonymize each document, returning ``doc_id, text, n_replaced, kinds``.

    Replaces e-mail and IP addresses, phone, card, account and social security numbers, secrets,
    and the names and street addresses that :mod:`riskloom.llm.entities` can recognise. Surrogates
    preserve the mention's format and script, and the gender of names. All other text is unchanged.

    ``key`` is visible in query plans, and anyone who has it can test guesses of the original values.
    If omitted, it is derived from all texts that contain a mention: reruns produce the same
    surrogates, but a changed corpus produces new ones.

    Null texts become empty strings. Every row is returned and fully pseudonymized, including
    duplicate rows and rows with a null id. Empty input returns an empty result.
    """
    texts = select_id_and_text(documents, id_column, text_column)
    texts = texts.withColumn("text_key", unhex(sha2("text", 256)))
    mentions = materialize(_extract_mentions(texts))
    entities = mentions.select("kind", "entity").distinct()
    surrogate_lookup = assign_surrogates(entities, key or _derive_corpus_key(mentions))

    replacement = surrogates.match_mention_format(
        *map(col, ["surrogate", "entity", "mention", "kind"])
    )
    edit = struct("place", "kind", "mention", replacement.alias("replacement"))
    edits = (
        join_lookup(mentions, surrogate_lookup, ["kind", "entity"])
        .groupBy("text_key")
        .agg(sort_array(collect_list(edit)).alias("edits"))
        .select(
            "text_key",
            extract_names(col("edits.mention")).alias("names"),
            col("edits.replacement").alias("replacements"),
            sort_array(array_distinct("edits.kind")).alias("kinds"),
        )
    )
    return join_lookup(texts, edits, ["text_key"], "left").select(
        "doc_id",
        when(isnull("replacements"), col("text"))
        .otherwise(_replace_mentions())
        .alias("text"),
        expr("bigint(coalesce(array_size(replacements), 0)) AS n_replaced"),
        expr("coalesce(kinds, array()) AS kinds"),
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign a unique ``surrogate`` to each row of a deduplicated ``kind, entity`` DataFrame.

    Surrogates never match a real entity, except for given names, which are permuted among
    themselves. An entity whose first ``EXACT_SHAPE_ATTEMPTS`` candidates all collide gets a longer
    surrogate.
    """
    pending = materialize(entities)
    real_values = pending.filter(col("kind") != GIVEN_NAME).selectExpr(
        "kind", "entity AS surrogate"
    )
    given_names = surrogates.given_name_surrogates(key)
    assigned_dfs = []
    # Reserved values have a null entity, so they rank ahead of any colliding candidates.
    collision_window = Window.partitionBy("kind", "surrogate").orderBy(
        asc_nulls_first("entity")
    )
    for attempt in range(MAX_ATTEMPTS):
        candidates = _generate_candidates(pending, key, attempt, given_names)
        reserved = reduce(
            DataFrame.unionByName,
            [df.drop("entity") for df in assigned_dfs],
            real_values,
        )
        if attempt:
            # Few entities need a retry, so only reshuffle reserved values that match a candidate.
            candidate_values = candidates.drop("entity").distinct()
            reserved = join_lookup(
                reserved, candidate_values, ["kind", "surrogate"], "left_semi"
            )
        checked_candidates = materialize(
            candidates.unionByName(reserved, allowMissingColumns=True)
            .withColumn("is_free", row_number().over(collision_window) == 1)
            .filter("entity IS NOT NULL")
        )
        assigned_dfs.append(checked_candidates.filter("is_free").drop("is_free"))
        pending = checked_candidates.filter("NOT is_free").select("kind", "entity")
        if not pending.count():
            return reduce(DataFrame.unionByName, assigned_dfs)
    raise RuntimeError(f"Some entities found no free surrogate in {MAX_ATTEMPTS} draws")


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Return ``text_key, place, mention, kind, entity`` for each mention in each distinct text."""
    context_mentions = col("in_context")
    names = col("names")
    with_bare_names = regexp_extract_all("text", mention_pattern(names), 0)
    all_mentions = when(size(names) > 0, with_bare_names).otherwise(context_mentions)
    return (
        texts.withColumn("in_context", regexp_extract_all("text", mention_pattern(), 0))
        .withColumn("names", extract_names(context_mentions))
        .select("text_key", posexplode(all_mentions).alias("place", "mention"))
        .distinct()
        .withColumn("kind", classify_mention(col("mention")))
        .withColumn("entity", normalise_mention(col("mention"), col("kind")))
    )


def _derive_corpus_key(mentions: DataFrame) -> str:
    """Derive a 256-bit key that can only be computed from all texts that contain a mention."""
    hash_exprs = [
        f"bit_xor(xxhash64(substr(text_key, {start}, 8)))" for start in (1, 9, 17, 25)
    ]
    return " ".join(
        map(str, mentions.filter("place = 0").selectExpr(*hash_exprs).first())
    )


def _generate_candidates(
    pending: DataFrame, key: str, attempt: int, given_names: Column
) -> DataFrame:
    kind, entity = col("kind"), col("entity")
    message = concat_ws("\n", lit(key), lit(str(attempt)), kind, entity)
    extra_chars = max(0, attempt + 1 - EXACT_SHAPE_ATTEMPTS)
    return (
        pending.withColumn("seed", sha2(concat(lit(key), sha2(message, 256)), 256))
        .withColumn("shape", surrogates.lengthen_shape(entity, kind, extra_chars))
        .withColumn(
            "draft", surrogates.draft(col("shape"), kind, col("seed"), given_names)
        )
        .withColumn(
            "draft", surrogates.restore_street_words(col("draft"), col("shape"), kind)
        )
        .select(
            kind,
            entity,
            surrogates.with_check_digits(col("draft"), kind).alias("surrogate"),
        )
    )


def _replace_mentions() -> Column:
    """Split the text on mentions and interleave the segments with their replacements."""
    segments = split("text", mention_pattern(col("names")), -1)
    interleaved = zip_with(
        segments,
        "replacements",
        lambda segment, replacement: concat_ws("", segment, replacement),
    )
    return array_join(interleaved, "")
