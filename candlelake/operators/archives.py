"""Extract checksums, member lists, text lines and CSV records from binary rows of ZIP archives.

Python handles only decompression and emits text in bounded-size blocks. Spark splits the lines,
parses headers and maps fields to columns. Corrupt archives are flagged in the result instead of
raising an exception.
"""

import hashlib
import io
import zipfile
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    lit,
    octet_length,
    posexplode_outer,
    sha2,
    split,
    struct,
)

from candlelake.functions.paths import is_history_file, snapshot_date
from candlelake.operators.expansion import flat_map_rows
from candlelake.operators.headers import parse_csv_fields, describe_headers
from candlelake.operators.joins import skew_safe_join
from candlelake.workspace import pin

BLOCK_BYTES = 256 * 1024

# Maximum bytes per archive buffered during validation, to avoid decompressing them twice.
MAX_BUFFERED_BYTES = 16 * 1024 * 1024

_MemberOpeners = dict[zipfile.ZipInfo, Callable[[], io.BufferedIOBase]]

_LISTING_SCHEMA = pa.schema(
    {"ok": pa.bool_(), "members": pa.list_(pa.string()), "members_count": pa.int32()}
)
_DIGEST_TYPE = pa.struct(
    {"member": pa.string(), "size": pa.int64(), "sha256": pa.string()}
)
_PARTS_SCHEMA = pa.schema(
    {"member_no": pa.int32(), "part_no": pa.int32(), "content": pa.binary()}
)
BLOCKS_SCHEMA = pa.schema(
    {
        "ok": pa.bool_(),
        "member_no": pa.int32(),
        "member": pa.string(),
        "header": pa.string(),
        "first_line_no": pa.int64(),
        "text": pa.string(),
    }
)


def _read_members_if_valid(
    content: bytes, buffer_capacity: int = 0
) -> _MemberOpeners | None:
    """Return an opener per member, or None if any member is unreadable or fails its checksum.

    Members are buffered in memory up to a total of ``buffer_capacity`` bytes; the rest are
    decompressed again when opened.
    """
    openers = {}
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        for info in archive.infolist():
            fits_in_buffer = info.file_size <= buffer_capacity
            with archive.open(info) as member:
                blocks = iter(partial(member.read, BLOCK_BYTES), b"")
                buffered = b"".join(block for block in blocks if fits_in_buffer)
            buffer_capacity -= len(buffered)
            openers[info] = (
                partial(io.BytesIO, buffered)
                if fits_in_buffer
                else partial(archive.open, info)
            )
    except MemoryError:
        raise
    except Exception:
        # Each codec raises different errors for corrupt data. Catching them all is safe because
        # only in-memory bytes are read.
        return None
    return openers


def _list_members(content: bytes) -> Iterator[dict]:
    openers = _read_members_if_valid(content)
    if openers is None:
        yield {"ok": False, "members": []}
    else:
        names = [info.filename for info in openers]
        yield {"ok": True, "members": names, "members_count": len(names)}


def read_member_blocks(member: io.BufferedIOBase) -> Iterator[dict]:
    """Yield blocks of complete LF-separated lines, each with the member's first line as header."""
    header, line_no = None, 1
    while data := member.read(BLOCK_BYTES) + member.readline():
        text = data.decode("utf-8-sig" if header is None else "utf-8", "replace")
        if text:
            text = text.replace("\r\n", "\n").removesuffix("\n")
            header = text.partition("\n")[0] if header is None else header
            yield {"header": header, "first_line_no": line_no, "text": text}
            line_no += text.count("\n") + 1


def _read_archive_blocks(content: bytes) -> Iterator[dict]:
    openers = _read_members_if_valid(content, MAX_BUFFERED_BYTES)
    yield {"ok": openers is not None, "member_no": 0, "first_line_no": 0}
    for member_no, (info, open_member) in enumerate((openers or {}).items(), start=1):
        if not info.is_dir():
            with open_member() as member:
                for block in read_member_blocks(member):
                    yield {
                        "ok": True,
                        "member_no": member_no,
                        "member": info.filename,
                        **block,
                    }


def _compute_member_digests(content: bytes) -> Iterator[dict]:
    archive = zipfile.ZipFile(io.BytesIO(content))
    members = []
    for info in archive.infolist():
        members.append({"member": info.filename})
        if not info.is_dir():
            with archive.open(info) as member:
                digest = hashlib.file_digest(member, "sha256").hexdigest()
                members[-1] |= {"size": member.tell(), "sha256": digest}
    yield {"members": members}


def _parts(content: bytes) -> Iterator[dict]:
    archive = zipfile.ZipFile(io.BytesIO(content))
    for member_no, info in enumerate(archive.infolist(), start=1):
        with archive.open(info) as member:
            for part_no in range(info.file_size // BLOCK_BYTES + 1):
                part = member.read(BLOCK_BYTES)
                yield {"member_no": member_no, "part_no": part_no, "content": part}


def _flat_map_archives(
    archives: DataFrame,
    extract_fn: Callable[[bytes], Iterator[dict]],
    added_schema: pa.Schema,
) -> DataFrame:
    """Replace each archive's ``content`` with the rows that ``extract_fn`` yields for it."""
    return flat_map_rows(
        archives,
        lambda archive: extract_fn(archive["content"]),
        added_schema,
        ["content"],
    )


def with_member_digests(archives: DataFrame) -> DataFrame:
    """Replace the ``content`` of valid archives with ``members``, including sizes and digests."""
    return _flat_map_archives(
        archives,
        _compute_member_digests,
        pa.schema({"members": pa.list_(_DIGEST_TYPE)}),
    )


def extract_member_contents(archives: DataFrame) -> DataFrame:
    """Replace the ``content`` of valid archives with each member's content, in numbered parts."""
    return _flat_map_archives(archives, _parts, _PARTS_SCHEMA)


def inspect_archives(archives: DataFrame) -> DataFrame:
    """Replace ``content`` with ``ok``, ``members`` (in archive order) and ``members_count``."""
    return _flat_map_archives(archives, _list_members, _LISTING_SCHEMA)


def extract_text_blocks(archives: DataFrame, mark_sound: bool = False) -> DataFrame:
    """Replace ``content`` with blocks of member text.

    A corrupt archive produces a single status row with ``member_no`` 0 and ``ok`` false. With
    ``mark_sound``, valid archives also get a status row. Blocks are rebalanced across partitions
    so that a large archive, although decompressed by one task, is parsed in parallel.
    """
    blocks = _flat_map_archives(archives, _read_archive_blocks, BLOCKS_SCHEMA)
    return blocks.filter(expr("member_no > 0 OR NOT ok") | lit(mark_sound)).hint(
        "rebalance"
    )


def explode_block_lines(blocks: DataFrame) -> DataFrame:
    """Explode each block into one row per ``line``, with its ``line_no`` within the member."""
    passthrough_cols = [
        name
        for name in blocks.columns
        if name not in ("header", "first_line_no", "text")
    ]
    exploded_lines = posexplode_outer(split("text", "\n")).alias("offset", "line")
    return blocks.select(*passthrough_cols, "first_line_no", exploded_lines).selectExpr(
        *passthrough_cols, "first_line_no + coalesce(offset, 0) AS line_no", "line"
    )


def _filter_history_blocks(blocks: DataFrame) -> DataFrame:
    history_blocks = blocks.filter(is_history_file("member"))
    return describe_headers(history_blocks).withColumn(
        "snapshot_date", snapshot_date("member")
    )


def parse_member_headers(blocks: DataFrame) -> DataFrame:
    """Return one row per history CSV member, listing its present, missing and extra columns."""
    first_blocks = _filter_history_blocks(blocks.filter("first_line_no = 1"))
    return first_blocks.drop("first_line_no", "text", "layout")


def parse_member_records(blocks: DataFrame) -> DataFrame:
    """Parse the non-empty data lines of usable history members, mapping fields by header name."""
    usable_blocks = _filter_history_blocks(blocks).filter("usable")
    lines = explode_block_lines(
        usable_blocks.drop("ok", "column_names", "missing", "extra", "usable")
    )
    return parse_csv_fields(lines.filter("line_no > 1 AND line != ''"))


def with_checksum(archives: DataFrame) -> DataFrame:
    """Add the ``sha256`` digest and the ``size`` of each file's content."""
    size = octet_length("content").cast("bigint")
    return archives.withColumns({"sha256": sha2("content", 256), "size": size})


def find_duplicate_files(digests: DataFrame, id_col: str = "archive_id") -> DataFrame:
    """Add the number of ``copies`` per ``sha256`` and the ``id_col`` of the earliest-landed copy.

    Ties on ``landed_at`` are broken by the smallest ``id_col`` value.
    """
    digests = pin(digests)
    checksum_stats_df = digests.groupBy("sha256").agg(
        count("*").alias("copies"),
        F.min(struct("landed_at", id_col))[id_col].alias(f"first_{id_col}"),
    )
    return skew_safe_join(digests, checksum_stats_df, "sha256", how="left")
