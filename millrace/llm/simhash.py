"""SimHash fingerprints (Charikar, 2002) and near-duplicate search with permuted block tables (Manku et al., 2007).

Fingerprinting, partitioning the tables into tiles and comparing the two sides of each tile all run in Spark SQL.
"""

from collections.abc import Iterable, Sequence
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.names import named
from millrace.llm.components import connected_components
from millrace.llm.corpus import readable, stored, text_hash
from millrace.operators.skew import salted_lookup_join
from millrace.session import shuffle_width

BITS = 64
# Texts sharing 80% of their five-word shingles differ in about 10 bits, and in at most this many 95% of the time.
RADIUS = 14
# Maximum block count when tables are keyed on a single block, so that keys stay long enough to be selective.
MAX_BLOCKS = 5
# Cap the weight so that one very long shingle cannot dominate a fingerprint.
MAX_TERM_WEIGHT = 64
# Approximate maximum number of fingerprints on each side of a comparison tile.
TILE_ROWS = 16_384
# Partition on at least this many key bits so that even small tables are spread across the cluster.
MIN_CELL_BITS = 5
# Maximum number of additional key bits that identify a bucket within a cell.
SLOT_BITS = 8
# Each fingerprint is compared with this many others at a time, which generated code holds in variables.
BLOCK_PAIRS = 32


def compute_fingerprints(
    docs: DataFrame, width: int = 5, keep: Sequence[str] = ("doc_id",), salt: int = 0
) -> DataFrame:
    """Return the ``keep`` columns and a 64-bit SimHash ``fingerprint`` that depends only on the text.

    Features are shingles of ``width`` lowercased alphanumeric words. Shingles are truncated at both ends
    of the text so that every word appears in the same number of them. Each occurrence adds its weight at
    the set bits of its hash and subtracts it at the others. The weight is its length, as longer shingles
    are rarer. A bit is set if its sum is positive, so a text without words has fingerprint 0. Each
    ``salt`` produces different hashes.

    Ids may be null or duplicated. Rows with the same ``keep`` values and text are deduplicated.
    """
    words = F.regexp_extract_all(
        F.lower(readable("text")), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    ).alias("words")
    shingle_words = [f"get(words, last - {offset})" for offset in range(width)]
    length_sql = " + ".join(
        f"coalesce(octet_length({word}), 0)" for word in shingle_words
    )
    hash_args = ", ".join([str(salt), *shingle_words] if salt else shingle_words)
    shingles_df = (
        docs.select(
            *(named(name).alias(f"kept_{i}") for i, name in enumerate(keep)),
            text_hash(),
            words,
        )
        .withColumn(
            "last",
            F.explode(F.expr(f"sequence(0, greatest(size(words) + {width - 2}, 0))")),
        )
        .selectExpr(
            "*",
            f"xxhash64({hash_args}) AS hash",
            f"least({length_sql}, {MAX_TERM_WEIGHT}) AS weight",
        )
    )
    bit_sums = (
        f"2 * sum((shiftright(hash, {bit}) & 1) * weight) - sum(weight)"
        for bit in range(BITS)
    )
    fingerprint_sql = " | ".join(
        f"shiftleft(bigint({bit_sum} > 0), {bit})"
        for bit, bit_sum in enumerate(bit_sums)
    )
    fingerprints_df = shingles_df.groupBy(shingles_df.columns[: len(keep) + 1]).agg(
        F.expr(fingerprint_sql)
    )
    return fingerprints_df.drop("text_hash").toDF(*keep, "fingerprint")


def with_second_fingerprints(
    fingerprints_df: DataFrame, docs: DataFrame, width: int = 5
) -> DataFrame:
    """Add an independent ``second`` fingerprint of ``docs``, joined on ``text_hash``, and materialize the result."""
    second_df = compute_fingerprints(
        docs.select("text", text_hash()), width, ["text_hash"], salt=1
    ).toDF("text_hash", "second")
    return stored(salted_lookup_join(fingerprints_df, second_df, ["text_hash"]))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - F.bit_count(left.bitwiseXOR(right)) / BITS


def find_near_pairs(
    fingerprints_df: DataFrame, radius: int = RADIUS, key_blocks: int = 1
) -> DataFrame:
    """Return each distinct pair ``a < b`` of ``fingerprint`` values within Hamming distance ``radius``.

    Fingerprints are split into enough blocks that such a pair shares at least ``key_blocks`` of them. One
    table is keyed on each combination of that many blocks, and a pair is emitted only by the first table
    in which it matches. A large radius would make single-block keys too short, so these may differ in a few
    bits, and each bucket also probes the buckets within that distance. Null fingerprints are ignored.
    """
    distinct_df = stored(fingerprints_df.select("fingerprint").dropna().distinct())
    candidates_df, matches = _find_matches(
        distinct_df, radius, key_blocks, "fingerprint < other.fingerprint"
    )
    return candidates_df.select(
        F.col("fingerprint").alias("a"), F.explode(matches["fingerprint"]).alias("b")
    )


def cluster_fingerprints(
    fingerprints_df: DataFrame, radius: int = RADIUS, key_blocks: int = 1
) -> DataFrame:
    """Cluster materialized ``(doc_id, fingerprint)`` rows, returning both columns with ``n_links`` and ``class_id``.

    Rows are linked if their fingerprints are within Hamming distance ``radius``, and ``class_id`` is the
    minimum id in the connected component. Identical fingerprints are counted rather than paired. A row
    with a null id or fingerprint has no links and forms its own cluster.

    One in 300,000 pairs of unrelated texts is within 14 bits, which would chain a large corpus into one cluster.
    Rows from ``with_second_fingerprints`` must therefore also have a combined distance of at most twice the radius.

    The full edge list is never materialized. The first pass counts each fingerprint's links and keeps only the edge
    to its lowest-id neighbor. That leaves a few components per cluster, which a second pass over only the linked
    fingerprints merges.
    """
    key_cols = ["fingerprint", "second"]
    distance_sql = " + ".join(f"bit_count({name} ^ other.{name})" for name in key_cols)
    fingerprints_df = fingerprints_df.selectExpr(
        "doc_id",
        "fingerprint",
        "second" if "second" in fingerprints_df.columns else "0L AS second",
    )
    groups_df = stored(
        fingerprints_df.dropna()
        .groupBy(key_cols)
        .agg(F.min("doc_id").alias("id"), F.count("*").alias("size"))
    )

    candidates_df, matches = _find_matches(
        groups_df, radius, key_blocks, f"{distance_sql} BETWEEN 1 AND {2 * radius}"
    )
    neighbor_stats_df = stored(
        candidates_df.select(*key_cols, "id", matches.alias("near"))
        .selectExpr(
            *key_cols,
            "id",
            "aggregate(near.size, 0L, (a, b) -> a + b) AS others",
            "array_min(near.id) AS least",
        )
        .groupBy(*key_cols, "id")
        .agg(F.sum("others").alias("others"), F.min("least").alias("least"))
        .filter("others > 0")
    )
    components_df = neighbor_stats_df.join(
        connected_components(neighbor_stats_df.selectExpr("id AS a", "least AS b")),
        "id",
        "left",
    )
    linked_df = stored(
        components_df.selectExpr(*key_cols, "others", "coalesce(component, id) AS root")
    )

    candidates_df, matches = _find_matches(
        linked_df.drop("others"),
        radius,
        key_blocks,
        f"other.root < root AND {distance_sql} <= {2 * radius}",
    )
    root_edges_df = candidates_df.select(
        F.col("root").alias("a"),
        F.explode(F.array_distinct(matches["root"])).alias("b"),
    ).distinct()
    merged_df = salted_lookup_join(
        linked_df,
        connected_components(root_edges_df).withColumnRenamed("id", "root"),
        ["root"],
    )
    clusters_df = groups_df.join(merged_df, key_cols, "left").selectExpr(
        *key_cols,
        "size - 1 + coalesce(others, 0) AS links",
        "coalesce(component, root, id) AS least_id",
    )
    return salted_lookup_join(fingerprints_df, clusters_df, key_cols).selectExpr(
        "doc_id",
        "fingerprint",
        "if(doc_id IS NULL, 0, coalesce(links, 0)) AS n_links",
        "if(doc_id IS NULL, NULL, coalesce(least_id, doc_id)) AS class_id",
    )


def _find_matches(
    rows: DataFrame, radius: int, key_blocks: int, condition: str
) -> tuple[DataFrame, Column]:
    """Return the candidate rows and an array column expression that lists their matches.

    ``rows`` must be materialized. Each row appears once per ``block`` that contains a nearby fingerprint. A match
    is a row ``other`` within the radius that satisfies ``condition``, and it appears in only one of a row's arrays.
    """
    probe_radius = radius // MAX_BLOCKS if key_blocks == 1 else 0
    masks = _table_masks(radius // (probe_radius + 1) + key_blocks, key_blocks)
    block_cols = {
        f"other_{i}": F.get("block", i)["fingerprint"] for i in range(BLOCK_PAIRS)
    }
    # Higher-order array functions are interpreted, so use scalar comparisons to prune the many non-matching blocks first.
    candidates_df = (
        _join_neighbouring_buckets(rows, masks, probe_radius)
        .withColumns(block_cols)
        .select("table_no", "block", *block_cols, F.inline("guests"))
        .filter(
            " OR ".join(
                f"bit_count(fingerprint ^ {name}) <= {radius}" for name in block_cols
            )
        )
    )
    xor_sql = "(fingerprint ^ other.fingerprint)"
    first_table_cases = " ".join(
        f"WHEN bit_count({xor_sql} & {mask}L) <= {probe_radius} THEN {n}"
        for n, mask in enumerate(masks)
    )
    predicate = f"bit_count({xor_sql}) <= {radius} AND {condition} AND table_no = CASE {first_table_cases} END"
    return candidates_df.drop(*block_cols), F.expr(
        f"filter(block, other -> {predicate})"
    )


def _join_neighbouring_buckets(
    rows: DataFrame, masks: list[int], probe_radius: int
) -> DataFrame:
    """Pair each bucket's rows (``guests``) with every ``block`` within ``probe_radius`` key bits, per ``table_no``.

    The first bits of a key select its cell, with more bits used for larger inputs. The next bits select the bucket's
    slot in that cell. A tile is a pair of cells. Only tiles are shuffled, and their buckets are paired locally.
    """
    key_bits = max(len(_set_bit_positions(mask)) for mask in masks)
    cell_bits = min(
        max(MIN_CELL_BITS, (rows.count() // TILE_ROWS).bit_length()), key_bits
    )
    slot_bits = min(SLOT_BITS, key_bits - cell_bits)
    cell_keys = ["table_no", "key"]
    cells_df, cell_parts_df = _partition_cells(rows, masks, cell_bits, slot_bits)
    cell_flips_sql = _array_sql(_flip_masks(cell_bits, probe_radius))
    probes_df = (
        cell_parts_df.selectExpr(
            "table_no",
            "key AS home",
            "hosts AS guests",
            f"explode({cell_flips_sql}) AS flip",
        )
        .withColumn("key", F.expr("home ^ flip"))
        .filter("home <= key")
        .join(cells_df, cell_keys)
        .selectExpr(
            *cell_keys, "guests", "flip", "explode(sequence(0, parts - 1)) AS part"
        )
    )
    # Force a sort-merge join: Spark underestimates array sizes and would broadcast a whole table.
    tiles_df = probes_df.join(cell_parts_df.hint("merge"), [*cell_keys, "part"])
    slot_flips_sql = _array_sql(
        _array_sql(_flip_masks(slot_bits, probe_radius - n_flipped))
        for n_flipped in range(probe_radius + 1)
    )
    return (
        tiles_df.selectExpr(
            "*", "explode(if(flip = 0, array(false), array(false, true))) AS back"
        )
        .selectExpr(
            "table_no",
            "flip",
            "if(back, hosts, guests) AS guests",
            "if(back, guests, hosts) AS hosts",
        )
        .selectExpr("table_no", "flip", "hosts", "posexplode(guests) AS (slot, guests)")
        .selectExpr(
            "table_no",
            "hosts",
            "slot",
            "guests",
            f"explode({slot_flips_sql}[bit_count(flip)]) AS further",
        )
        .selectExpr("table_no", "guests", "explode(hosts[slot ^ further]) AS block")
        .selectExpr("table_no", "block", "explode(guests) AS guests")
    )


def _partition_cells(
    rows: DataFrame, masks: list[int], cell_bits: int, slot_bits: int
) -> tuple[DataFrame, DataFrame]:
    """Return each cell's partition count (``parts``) and each partition's row blocks indexed by slot (``hosts``)."""
    keys_sql = _array_sql(
        _extract_bits_sql(_set_bit_positions(mask)[: cell_bits + slot_bits])
        for mask in masks
    )
    entries_df = rows.selectExpr(
        "struct(*) AS member", f"posexplode({keys_sql}) AS (table_no, key)"
    ).selectExpr(
        "member",
        "table_no",
        f"key % {1 << cell_bits} AS key",
        f"int(shiftright(key, {cell_bits})) AS slot",
    )
    cell_keys = ["table_no", "key"]
    last_block_sql = f"int((size(members) - 1) DIV {BLOCK_PAIRS})"
    cells_df = stored(
        entries_df.groupBy(cell_keys).agg(
            F.expr(f"ceil(count(*) / {TILE_ROWS}) AS parts")
        )
    )
    blocks_sql = f"transform(sequence(0, {last_block_sql}), n -> slice(members, n * {BLOCK_PAIRS} + 1, {BLOCK_PAIRS}))"
    return cells_df, (
        salted_lookup_join(entries_df, cells_df, cell_keys, "inner")
        .withColumn("part", F.expr("pmod(xxhash64(member), parts)"))
        .repartition(shuffle_width(rows.sparkSession), *cell_keys, "part")
        .groupBy(*cell_keys, "part", "slot")
        .agg(F.collect_list("member").alias("members"))
        .groupBy(*cell_keys, "part")
        .agg(
            F.expr(
                f"map_from_entries(collect_list(struct(slot, {blocks_sql}))) AS buckets"
            )
        )
        .selectExpr(
            *cell_keys,
            "part",
            f"transform(sequence(0, {(1 << slot_bits) - 1}), slot -> buckets[slot]) AS hosts",
        )
    )


def _extract_bits_sql(bits: list[int]) -> str:
    """Build a SQL expression that packs the given bits of ``fingerprint`` into an integer."""
    return (
        " | ".join(
            f"shiftleft(shiftright(fingerprint, {bit}) & 1, {n})"
            for n, bit in enumerate(bits)
        )
        or "0L"
    )


def _array_sql(items: Iterable) -> str:
    return f"array({', '.join(map(str, items))})"


def _table_masks(count: int, key_blocks: int) -> list[int]:
    """Return each table's key bitmask as a signed integer, for fingerprints split into ``count`` blocks."""
    block_masks = [
        (1 << end) - (1 << start)
        for start, end in pairwise(BITS * i // count for i in range(count + 1))
    ]
    return [
        _to_signed_int64(sum(combination))
        for combination in combinations(block_masks, key_blocks)
    ]


def _flip_masks(bits: int, max_flips: int) -> list[int]:
    """Return all masks of width ``bits`` with at most ``max_flips`` bits set."""
    return [
        sum(1 << bit for bit in positions)
        for count in range(max_flips + 1)
        for positions in combinations(range(bits), count)
    ]


def _set_bit_positions(mask: int) -> list[int]:
    return [bit for bit in range(BITS) if mask >> bit & 1]


def _to_signed_int64(bits: int) -> int:
    return int.from_bytes(bits.to_bytes(8), signed=True)
