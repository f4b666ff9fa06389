"""Pseudonymize PII with keyed surrogates, using only DataFrame operations.

A corpus-wide lookup table maps each entity to its surrogate, so all mentions of an entity get the same surrogate
regardless of document or formatting. Collision checks on that table ensure that distinct entities get distinct
surrogates. Only documents that contain PII are shuffled.
"""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    row_number,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)

from footfall.llm.entities import (
    contains_pii,
    build_mention_pattern,
    parse_mention,
    apply_original_format,
)
from footfall.llm.lookalikes import generate_surrogate
from footfall.operators.joins import join_lookup, union_by_name
from footfall.sources.scratch import checkpoint_rows

_ENTITY_KEYS = ["kind", "entity"]


def replace_entities(
    docs: DataFrame, key: bytes, report: str | None = "replaced"
) -> DataFrame:
    """Replace each PII mention in ``text`` with a surrogate and list their kinds, in order, in the ``report`` column.

    Covers personal names and the kinds in :data:`footfall.llm.entities.ENTITY_PATTERNS`. All other text and nulls are
    left unchanged, and every row is preserved regardless of its id. Output is deterministic for a given corpus and key.
    Anyone with the key can test guesses of the original values, and the key can be recovered from the query plans.
    """
    if not key:
        raise ValueError("the key must not be empty")
    text = col("doc.text")
    nested_docs = docs.select(struct("*").alias("doc"))
    # Checkpointing makes the generated row ids stable, so they are safe to use as a join key.
    pii_docs = checkpoint_rows(
        nested_docs.filter(contains_pii(text)).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    mentions = checkpoint_rows(
        pii_docs.select(
            "row", posexplode(regexp_extract_all(text, build_mention_pattern(text), 0))
        ).select("row", "pos", inline(array(parse_mention(col("col")))))
    )
    replacement_text = concat(
        "lead", apply_original_format(col("surrogate"), col("kind"), col("value"))
    )
    replacements = (
        join_lookup(mentions, build_surrogate_table(mentions, key), _ENTITY_KEYS)
        .groupBy("row")
        .agg(
            sort_array(
                collect_list(struct("pos", "kind", replacement_text.alias("text")))
            ).alias("new")
        )
    )
    segments = zip_with(
        split(text, build_mention_pattern(text)),
        "new.text",
        lambda prefix, replacement: concat_ws("", prefix, replacement),
    )
    pseudonymized = pii_docs.join(replacements, "row", "left").select(
        col("doc").withField("text", array_join(segments, "")).alias("doc"),
        col("new.kind").alias("kinds"),
    )
    result = union_by_name(pseudonymized, nested_docs.filter(~contains_pii(text)))
    if report is not None:
        result = result.withColumn(
            "doc", col("doc").withField(report, coalesce("kinds", array()))
        )
    return result.select("doc.*")


def build_surrogate_table(entities: DataFrame, key: bytes) -> DataFrame:
    """Map each distinct ``kind`` and ``entity`` to a ``surrogate``.

    A surrogate never equals another surrogate or an original entity of the same kind. Each attempt generates a
    candidate for every unassigned entity. On a collision, the smallest entity gets the candidate and the rest retry
    until all are assigned. An entity's surrogate therefore differs between two corpora only after a collision.
    """
    mapping = (
        entities.select(*_ENTITY_KEYS)
        .distinct()
        .withColumn("surrogate", lit(None).cast("string"))
    )
    candidate = coalesce(
        "surrogate", generate_surrogate(col("kind"), col("entity"), col("attempt"), key)
    )
    # Collision priority: original entity values, then previously assigned surrogates, then new candidates.
    priority = when(isnull("surrogate"), 2).otherwise(1)
    claims = array(
        struct(lit(0).alias("seniority"), col("entity").alias("claim")),
        struct(priority.alias("seniority"), candidate.alias("claim")),
    )
    is_top_ranked = (
        row_number().over(
            Window.partitionBy("claim", "kind").orderBy("seniority", "entity")
        )
        == 1
    )
    for attempt in count():
        mapping = checkpoint_rows(
            mapping.withColumn("attempt", lit(attempt))
            .select(*_ENTITY_KEYS, inline(claims))
            .withColumn("surrogate", when(is_top_ranked, col("claim")))
            .filter(col("seniority") > 0)
            .select(*_ENTITY_KEYS, "surrogate")
        )
        if not mapping.filter(isnull("surrogate")).count():
            return mapping
