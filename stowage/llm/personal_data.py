"""Detect personal data (PII) by bootstrapping from a few high-precision formats.

Email addresses, IP addresses, card numbers and international phone numbers are matched by format and used as seeds.
The words around them form context patterns, such as ``reach me at _``, and any other identifier-like mention in the
same pattern is a candidate instance. Patterns and instances then score each other iteratively (Agichtein and
Gravano, "Snowball", 2000): a pattern is trusted if many of its matches are trusted, and trusted patterns propagate
confidence to new instances, which can in turn surface new patterns.

A pattern is scored against all its occurrences in the corpus, so common words that merely happen to precede a
seed are not trusted. Only built-in functions are used, and no text is shuffled.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count_if,
    create_map,
    explode,
    explode_outer,
    forall,
    get,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from stowage.llm.frames import (
    document_key,
    prefilter_by_key_hash,
    restore_columns,
    stash_columns,
)
from stowage.operators.joins import salted_join
from stowage.workspace import checkpoint_frame

# Seed regexes, in order of precedence. Possessive quantifiers and lookbehinds do not change the matches, but they
# keep matching time linear and avoid stack overflows on very long words and numbers.
SEED_FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
DISCOVERED_KIND = "identifier"
SPAN_KINDS = (*SEED_FORMATS, DISCOVERED_KIND)

_WORD_CHARACTER = r"[\p{L}\p{M}0-9@+_]"
_IDENTIFYING_CHARACTER = "[0-9@_]"
# A mention is a candidate identifier: joined words or groups of digits that contain a digit, @ or _.
MENTION_PATTERN = (
    rf"(?<!{_WORD_CHARACTER})(?=[\p{{L}}\p{{M}}.%:/#+-]{{0,64}}+{_IDENTIFYING_CHARACTER}){_WORD_CHARACTER}++"
    rf"(?:(?:(?<=[0-9])[\x20().-]{{1,3}}+(?=[0-9])|[.%:/#-]){_WORD_CHARACTER}++)*+"
)
# Replaces each mention in tokenized text. It is unambiguous because no other token is a single digit.
MENTION_PLACEHOLDER = "0"
INSTANCE_LENGTH_RANGE = (5, 256)
# Token offsets of each context pattern, relative to the mention.
CONTEXT_OFFSETS = ((-1,), (-2, -1), (-1, 1))
# Fraction of a pattern's confidence that its instances inherit, so that confidence decays along long chains.
DAMPING = 0.9
# Relative changes in total confidence below this are treated as floating-point error.
SUMMATION_TOLERANCE = 1e-12


def _passes_luhn(digits: Column) -> Column:
    def luhn_term(position: Column) -> Column:
        digit = F.ascii(substr(digits, -position, lit(1))) - ord("0")
        return (
            when(position % 2 == 1, digit)
            .when(digit > 4, 2 * digit - 9)
            .otherwise(2 * digit)
        )

    positions = sequence(lit(1), length(digits))
    return (
        aggregate(positions, lit(0), lambda acc, position: acc + luhn_term(position))
        % 10
        == 0
    )


def _is_valid(kind: Column, value: Column) -> Column:
    digits = regexp_replace(value, "[^0-9]", "")
    return (
        when(
            kind == "ip",
            forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255),
        )
        .when(
            kind == "card", when(length(digits).between(14, 19), _passes_luhn(digits))
        )
        .when(kind == "phone", length(digits).between(10, 15))
        .when(kind == DISCOVERED_KIND, length(value).between(*INSTANCE_LENGTH_RANGE))
        .otherwise(True)
    )


def _tokenize_with_placeholders() -> Column:
    """Split ``text`` into lowercase tokens, replacing each mention with the placeholder."""
    text = col("text")
    masked = when(
        text.rlike(_IDENTIFYING_CHARACTER),
        regexp_replace(text, MENTION_PATTERN, MENTION_PLACEHOLDER),
    ).otherwise(text)
    return regexp_extract_all(lower(masked), lit(f"{_WORD_CHARACTER}++"), 0)


def _hash_context_patterns(words: Column, position: Column) -> Column:
    """Hash each context pattern around the token at ``position``."""
    context = {
        offset: coalesce(get(words, position + offset), lit(""))
        for offsets in CONTEXT_OFFSETS
        for offset in offsets
    }
    return array(
        *(
            xxhash64(lit(i), *(context[offset] for offset in offsets))
            for i, offsets in enumerate(CONTEXT_OFFSETS)
        )
    )


def _evaluate_once(expr: Column) -> Column:
    """Wrap an expression in a generator so that Spark does not recompute it at every reference."""
    return explode(array(expr))


def _find_matches(docs: DataFrame) -> DataFrame:
    """Return valid seeds and mentions as ``document``, ``kind``, ``start``, ``end``, ``value`` and ``patterns``."""
    words = col("words")
    mention_positions = array_compact(
        transform(words, lambda word, i: when(word == MENTION_PLACEHOLDER, i))
    )

    def extract_matches(kind: str, regex: str) -> Column:
        patterns = (
            transform(mention_positions, lambda i: _hash_context_patterns(words, i))
            if kind == DISCOVERED_KIND
            else array()
        )
        fields = {
            "gap": transform(split("text", regex), lambda gap: length(gap)),
            "value": regexp_extract_all("text", lit(regex), 0),
            "patterns": patterns.cast("array<array<bigint>>"),
        }
        return arrays_zip(*(column.alias(name) for name, column in fields.items()))

    regexes = {**SEED_FORMATS, DISCOVERED_KIND: MENTION_PATTERN}
    matches_by_kind = create_map(
        *(
            column
            for item in regexes.items()
            for column in (lit(item[0]), extract_matches(*item))
        )
    )
    matches = (
        docs.filter(col("text").rlike(_IDENTIFYING_CHARACTER))
        .select(
            document_key(),
            "text",
            _evaluate_once(_tokenize_with_placeholders()).alias("words"),
        )
        .select("document", explode(matches_by_kind).alias("kind", "matches"))
        .select("document", "kind", posexplode("matches").alias("number", "match"))
        .select("document", "kind", "number", "match.*")
        .filter(col("value").isNotNull())
        .distinct()
        .repartition("document")
    )
    # Matches and the gaps between them cover the whole text, so their cumulative length is each match's end offset.
    end = F.sum(col("gap") + length("value")).over(
        Window.partitionBy("document", "kind").orderBy("number")
    )
    with_offsets = matches.withColumns(
        {"start": end - length("value"), "end": end}
    ).drop("number", "gap")
    return with_offsets.filter(_is_valid(col("kind"), col("value")))


def _build_candidates(docs: DataFrame) -> DataFrame:
    """Return the matches with each value hashed as ``instance``; ``seeded`` flags spans that are or overlap a seed."""
    is_seed = col("kind") != DISCOVERED_KIND
    start = col("start")
    end = col("end")
    doc_window = Window.partitionBy("document")
    overlaps_previous_seed = (
        F.max(when(is_seed, end)).over(doc_window.orderBy(start)) > start
    )
    overlaps_next_seed = (
        F.min(when(is_seed, start)).over(doc_window.orderBy(start.desc())) < end
    )
    overlaps_seed = coalesce(overlaps_previous_seed | overlaps_next_seed, lit(False))
    return (
        _find_matches(docs)
        .withColumns({"instance": xxhash64(lower("value")), "seeded": overlaps_seed})
        .drop("value")
    )


def _compute_pattern_weights(
    docs: DataFrame, edges: DataFrame, min_support: int
) -> DataFrame:
    """Compute ``per_instance``, the confidence gained per fully trusted instance, for patterns with enough instances.

    This is the fraction of the pattern's occurrences that contain a mention, divided by its distinct instance count
    so that duplicate documents add nothing. Add-one smoothing of that count penalises rare patterns.
    """
    pattern_stats = edges.groupBy("pattern").agg(
        F.count("*").alias("instances"), F.sum("mentions").alias("mentions")
    )
    supported = checkpoint_frame(pattern_stats.filter(col("instances") >= min_support))
    occurrences = (
        docs.select(_evaluate_once(_tokenize_with_placeholders()).alias("words"))
        .select("words", posexplode("words").alias("place", "word"))
        .select(
            explode_outer(_hash_context_patterns(col("words"), col("place"))).alias(
                "pattern"
            )
        )
    )
    with_counts = supported.join(
        prefilter_by_key_hash(occurrences, supported, col("pattern"))
        .groupBy("pattern")
        .count(),
        "pattern",
    )
    return with_counts.selectExpr(
        "pattern", "instances", "mentions / count / (instances + 1) AS per_instance"
    )


def _bootstrap_pattern_confidence(
    graph: DataFrame, min_confidence: float, min_support: int, passes: int | None
) -> DataFrame:
    """Compute the ``confidence`` of each trusted ``pattern`` by iterating over the pattern-instance graph.

    Confidences never decrease. While no new pattern becomes trusted, each increase is at most ``DAMPING`` times the
    largest of the previous pass, which bounds the total remaining increase. Iteration stops when that bound cannot
    bring another pattern up to ``min_confidence``.
    """
    seeds = graph.filter("seeded").select("instance", lit(1.0).alias("trust"))
    confidence = col("confidence")
    is_trusted = confidence >= min_confidence
    instance_scores = seeds
    num_trusted = 0
    total_confidence = 0.0
    for pass_number in count(1):
        instances = instance_scores.groupBy("instance").agg(
            F.max("trust").alias("trust")
        )
        by_pattern = salted_join(graph, instances, ["instance"], "pattern").groupBy(
            "pattern"
        )
        supported = checkpoint_frame(
            by_pattern.agg(
                F.expr("sum(trust * per_instance) AS confidence"),
                F.count("*").alias("support"),
            )
            .filter(col("support") >= min_support)
            .drop("support")
        )
        trusted_patterns = supported.filter(is_trusted)
        prev_num_trusted = num_trusted
        prev_total_confidence = total_confidence
        num_trusted, total_confidence, best_untrusted = supported.agg(
            count_if(is_trusted),
            F.sum(when(is_trusted, confidence)),
            F.max(when(~is_trusted, confidence)),
        ).first()
        if not num_trusted or pass_number == passes:
            break
        if num_trusted == prev_num_trusted:
            delta = total_confidence - prev_total_confidence
            can_reach_threshold = (
                best_untrusted is not None
                and best_untrusted + delta * DAMPING / (1 - DAMPING) >= min_confidence
            )
            if (
                not can_reach_threshold
                or delta <= SUMMATION_TOLERANCE * total_confidence
            ):
                break
        trusted_edges = salted_join(graph, trusted_patterns, ["pattern"], "instance")
        instance_scores = seeds.unionByName(
            trusted_edges.select(
                "instance", (DAMPING * col("confidence")).alias("trust")
            )
        )
    return trusted_patterns


def extract_personal_data_spans(
    docs: DataFrame,
    min_confidence: float = 0.3,
    min_support: int = 3,
    passes: int | None = None,
) -> DataFrame:
    """Return one row per span: ``document`` (a struct with its ``doc_id``), ``kind``, ``start`` and ``end``.

    Offsets are zero-based in code points, and the end is exclusive. Seeds are the leftmost non-overlapping matches of
    each format, excluding those that fail validation: octets up to 255 for IP addresses, the Luhn check and 14 to 19
    digits for cards, and 10 to 15 digits for phone numbers. Spans of kind ``identifier`` are mentions in trusted
    patterns that overlap no seed. A trusted pattern has at least ``min_confidence`` and ``min_support`` distinct
    trusted instances. Scoring continues until no further pattern can become trusted. Set ``passes`` to cap the
    iterations and limit semantic drift.
    """
    if passes is not None and passes < 1:
        raise ValueError("passes must be at least 1")
    candidates = checkpoint_frame(_build_candidates(docs))
    span_cols = ["document", "kind", "start", "end"]
    mentions = candidates.filter(col("kind") == DISCOVERED_KIND).withColumn(
        "pattern", explode("patterns")
    )
    edges = mentions.groupBy("pattern", "instance").agg(
        F.count("*").alias("mentions"), F.max("seeded").alias("seeded")
    )
    edges = checkpoint_frame(edges)

    pattern_weights = _compute_pattern_weights(docs, edges, min_support)
    eligible_patterns = pattern_weights.filter(
        col("per_instance") * col("instances") >= min_confidence
    )
    graph = checkpoint_frame(
        salted_join(edges, eligible_patterns, ["pattern"], "instance")
    )
    trusted_patterns = _bootstrap_pattern_confidence(
        graph, min_confidence, min_support, passes
    )
    discovered = salted_join(
        mentions.filter("NOT seeded"),
        trusted_patterns,
        ["pattern"],
        "document",
        "left_semi",
    )
    return (
        candidates.filter(col("kind") != DISCOVERED_KIND)
        .select(span_cols)
        .unionByName(discovered.select(span_cols).distinct())
    )


def find_personal_data(docs: DataFrame, **options) -> DataFrame:
    """Add a ``spans`` array of ``kind``, ``start`` and ``end``, passing ``options`` to ``extract_personal_data_spans``.

    Spans are sorted by start, then in ``SPAN_KINDS`` order. Null or empty text gives an empty array. Each row gets the
    spans of its own text, even if its ``doc_id`` is null or duplicated.
    """
    precedence = array_position(lit(list(SPAN_KINDS)), col("kind"))
    sorted_spans = sort_array(
        collect_list(struct("start", precedence.alias("precedence"), "kind", "end"))
    )
    spans = transform(
        sorted_spans,
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    spans_by_doc = (
        extract_personal_data_spans(docs, **options)
        .groupBy("document")
        .agg(spans.alias("spans"))
    )
    with_spans = stash_columns(docs, document_key()).join(
        spans_by_doc, "document", "left"
    )
    return restore_columns(
        with_spans.withColumn("spans", coalesce("spans", array())), "spans"
    )
