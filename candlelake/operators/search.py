"""Batch substring search for a table of search terms, using an n-gram index.

Testing every term against every symbol would require a cross join. Instead, each term gets one
*join key* that all of its matches must have:

- ``gram``: an n-gram, with ``_`` at the positions where the term has that wildcard;
- ``pair``: two characters in order, any distance apart;
- ``length``: a minimum symbol length.

For most terms the key is exact (the ``decisive`` column): a symbol has the key if and only if it
matches, so the key's first symbols are the result. For the remaining terms, which have an inner
``%`` or exceed the n-gram length, the key only selects candidates. These are indexed into sorted
posting lists, which are intersected lazily until enough matches are found.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, collect_set, explode, expr, split, upper

from candlelake.functions.evaluation import projection_barrier
from candlelake.functions.text import normalize_symbol
from candlelake.operators.joins import skew_safe_join
from candlelake.operators.postings import PostingLists
from candlelake.operators.ranking import top_n_per_group
from candlelake.operators.requests import ENTRY_COLUMNS, public_entries
from candlelake.schemas import INDEX_KEY

# Maximum number of entries returned per search request.
MAX_SEARCH_RESULTS = 20

# The maximum indexed n-gram length, and the target number of symbols and of terms per tile. Both
# affect performance only.
NGRAM_LENGTH = 8
TILE_ROWS = 50_000

_MATCHES_SCHEMA = pa.schema({"term": pa.string(), "symbol": pa.string()})


def _term_join_keys(terms: DataFrame) -> DataFrame:
    """Derive each term's join ``key`` and flag whether it is exact (``decisive``).

    An exact key is the term itself, or its minimum length if it has only wildcards. Other terms
    use their longest literal substring or their first character pair.
    """
    literals = "transform(split(term, '[%_]+'), run -> struct(length(run) AS size, run AS text))"
    join_key = f"""CASE WHEN letters = '' THEN 'length ' || length(replace(core, '%'))
                   WHEN decisive THEN 'gram ' || core
                   WHEN run.size = 1 AND length(letters) > 1 THEN 'pair ' || left(letters, 2)
                   ELSE 'gram ' || left(run.text, {NGRAM_LENGTH}) END AS key"""
    is_exact = (
        f"letters = '' OR (length(core) <= {NGRAM_LENGTH} AND NOT contains(core, '%'))"
    )
    return (
        terms.selectExpr(
            "term", "btrim(term, '%') AS core", "translate(term, '%_', '') AS letters"
        )
        .selectExpr("*", f"array_max({literals}) AS run", f"{is_exact} AS decisive")
        .selectExpr("term", join_key, "decisive")
    )


def _exact_match_keys(symbols: DataFrame, term_keys: DataFrame) -> DataFrame:
    """Return each symbol's length keys, and its n-gram keys for the masks in ``term_keys``."""
    # A mask marks an n-gram's wildcard positions. There are at most 2 ** (NGRAM_LENGTH + 1) masks.
    mask = expr("regexp_replace(substr(key, 6), '[^_]', 'x')")
    masks = term_keys.filter("startswith(key, 'gram ')").agg(
        collect_set(split(mask, ""))
    )
    ngrams = """flatten(transform(filter(shapes, shape -> size(shape) <= length(folded)), shape ->
        transform(sequence(1, length(folded) - size(shape) + 1), start -> 'gram ' || array_join(
            transform(shape, (place, at) -> if(place = '_', '_', substr(folded, start + at, 1))),
            ''))))"""
    lengths = "transform(sequence(0, length(folded)), size -> 'length ' || size)"
    with_masks = symbols.withColumn("shapes", explode(array(masks.scalar())))
    return with_masks.selectExpr(
        "symbol", f"explode(array_distinct({ngrams} || {lengths})) AS key"
    )


def _candidate_match_keys(symbols: DataFrame) -> DataFrame:
    """Return each symbol's character-pair keys and wildcard-free n-gram keys."""
    ngrams = f"""flatten(transform(sequence(1, length(folded)), start ->
        transform(sequence(1, {NGRAM_LENGTH}), size -> 'gram ' || substr(folded, start, size))))"""
    pairs = """flatten(transform(letters, first -> transform(
        filter(letters, second -> locate(second, folded, instr(folded, first) + 1) > 0),
        second -> 'pair ' || first || second)))"""
    with_chars = symbols.selectExpr("*", "array_distinct(split(folded, '')) AS letters")
    return with_chars.selectExpr(
        "symbol", f"explode(array_distinct({ngrams} || {pairs})) AS key"
    )


def _match_in_tiles(
    term_keys: DataFrame, symbol_keys: DataFrame, count: int, tile_rows: int
) -> DataFrame:
    """Return the first ``count`` matches of each term in each tile of its join key.

    To handle skew, the terms and symbols of a hot key are both hashed into buckets. Each
    combination of a term bucket and a symbol bucket forms a tile.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_tile = None
        for batch in batches:
            matches = []
            for *tile, term, symbol, upper_symbol in zip(*batch.to_pydict().values()):
                if tile != current_tile:
                    current_tile, symbols, postings = tile, [], PostingLists()
                if term is None:
                    symbols.append(symbol)
                    postings.add(upper_symbol)
                else:
                    symbol_ids = postings.first_matches(term, count)
                    matches += (
                        {"term": term, "symbol": symbols[symbol_id]}
                        for symbol_id in symbol_ids
                    )
            yield pa.RecordBatch.from_pylist(matches, _MATCHES_SCHEMA)

    sides = ("term", "symbol")
    df = term_keys.select("key", "term").unionByName(
        symbol_keys, allowMissingColumns=True
    )
    bucket_counts = (
        ceil(F.count(side) / tile_rows).alias(f"{side}s") for side in sides
    )
    df = skew_safe_join(
        df,
        df.groupBy("key").agg(*bucket_counts).filter("terms > 0 AND symbols > 0"),
        "key",
    )
    for side in sides:
        hash_bucket = f"array(pmod(xxhash64({side}), {side}s))"
        all_buckets = f"sequence(0, {side}s - 1)"
        df = df.selectExpr(
            "*",
            f"explode(if({side} IS NULL, {all_buckets}, {hash_bucket})) AS {side}_part",
        )
    tile_key = ["key", "term_part", "symbol_part"]
    return (
        df.select(*tile_key, *sides)
        .repartition(*tile_key)
        # Nulls sort first, so a tile's symbols arrive in sorted order before its terms.
        .sortWithinPartitions(*tile_key, *sides)
        .withColumn("folded", upper("symbol"))
        .mapInArrow(search_partition, "term string, symbol string")
    )


def find_matching_symbols(
    terms: DataFrame, index: DataFrame, count: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return ``(term, symbol)`` pairs covering the first ``count`` matches of each upper-case term.

    A term returns more only if its key spans several tiles, and then up to ``count`` per tile.
    """
    symbols = index.select("symbol").distinct().withColumn("folded", upper("symbol"))
    term_keys = _term_join_keys(terms.distinct())
    top_symbols = top_n_per_group(
        _exact_match_keys(symbols, _term_join_keys(terms)), ["key"], ["symbol"], count
    )
    exact_matches = skew_safe_join(term_keys.filter("decisive"), top_symbols, "key")
    tile_matches = _match_in_tiles(
        term_keys.filter("NOT decisive"),
        _candidate_match_keys(symbols),
        count,
        tile_rows,
    )
    return exact_matches.select("term", "symbol").union(tile_matches)


def answer_search_requests(
    requests: DataFrame, index: DataFrame, limit: int = MAX_SEARCH_RESULTS
) -> DataFrame:
    """Return the first ``limit`` entries whose symbol contains each ``search`` request's term.

    Matching is case-insensitive; ``%`` matches any sequence of characters and ``_`` exactly one.
    Terms are deduplicated, so each is searched once regardless of how many requests use it.
    """
    searches = (
        requests.filter("endpoint = 'search'")
        .select(
            "request_id", projection_barrier(normalize_symbol("term").alias("term"))
        )
        .filter("term IS NOT NULL")
    )
    symbols = find_matching_symbols(searches.select("term"), index, limit)
    # Limiting early is safe: the overall top entries are among the top entries of the top symbols.
    entries = top_n_per_group(
        public_entries(index), ["symbol"], ["file_path"], limit
    ).drop("position")
    top_entries = top_n_per_group(
        skew_safe_join(symbols, entries, "symbol"), ["term"], INDEX_KEY, limit
    )
    responses = skew_safe_join(searches.distinct(), top_entries, "term")
    return responses.select("request_id", "position", *ENTRY_COLUMNS)
