"""Stage files extracted from each feed's archives, keeping the latest version of each name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, isnull, struct

from candlelake.functions.labels import first_matching_label
from candlelake.operators.archives import extract_member_contents, with_member_digests
from candlelake.operators.joins import skew_safe_join
from candlelake.operators.keyed import keep_last
from candlelake.schemas import LEDGER_KEY, Columns
from candlelake.sources.table import ParquetTable
from candlelake.workspace import temporary_pins

# When files share a name, the one that sorts last by these columns is staged.
_ARRIVAL_COLUMNS: Columns = {
    "started_at": "timestamp",
    "run_id": "bigint",
    "member_no": "int",
}
_FILE_KEY = ("member", "feed")

MEMBER_LIST_COLUMNS: Columns = dict.fromkeys(LEDGER_KEY, "string") | {
    "archive_id": "bigint",
    "zip_path": "string",
    "started_at": "timestamp",
    "run_id": "bigint",
    "members": "array<struct<member: string, size: bigint, sha256: string>>",
}
STAGED_FILE_COLUMNS: Columns = (
    dict.fromkeys(_FILE_KEY, "string")
    | _ARRIVAL_COLUMNS
    | {"part_no": "int", "content": "binary"}
)


def _explode_members(member_lists: DataFrame) -> DataFrame:
    entries = member_lists.selectExpr("*", "posexplode(members) AS (at, entry)")
    return entries.selectExpr(
        *member_lists.drop("members").columns, "at + 1 AS member_no", "entry.*"
    )


class StagingArea:
    """A folder containing the ``member_lists`` of extracted archives and the staged ``files``.

    Files are stored as table rows in size-limited chunks, so member names are never used as paths.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.member_lists = ParquetTable(
            spark, f"{path}/member_lists", MEMBER_LIST_COLUMNS, LEDGER_KEY
        )
        self.files = ParquetTable(
            spark, f"{path}/files", STAGED_FILE_COLUMNS, _FILE_KEY
        )

    def unpack(self, downloaded: DataFrame, archives: DataFrame) -> None:
        """Stage the archives for new ledger rows, copying only the latest version of each file."""
        runs = downloaded.selectExpr(
            *LEDGER_KEY,
            "archive_id",
            "path AS zip_path",
            "downloaded_at AS started_at",
            "run_id",
        )
        contents = archives.select("archive_id", "content")
        fetched = contents.join(
            runs.select("archive_id").distinct(), "archive_id", "left_semi"
        )
        self.files.recover()
        with temporary_pins(self.files.spark) as pin:
            member_lists = pin(runs.join(with_member_digests(fetched), "archive_id"))
            files = _explode_members(member_lists).filter("size IS NOT NULL")
            incoming_files = files.select(*_FILE_KEY, *_ARRIVAL_COLUMNS, "archive_id")
            latest_files = keep_last(incoming_files, _FILE_KEY, [*_ARRIVAL_COLUMNS])
            is_newer = isnull("staged") | (struct(*_ARRIVAL_COLUMNS) > col("staged"))
            files_to_stage = pin(
                latest_files.join(self._staged(), [*_FILE_KEY], "left").filter(is_newer)
            )
            members_to_extract = files_to_stage.groupBy("archive_id").agg(
                collect_set("member_no").alias("wanted")
            )
            parts = extract_member_contents(
                contents.join(members_to_extract, "archive_id")
            )
            parts = parts.filter("array_contains(wanted, member_no)").drop("wanted")
            self.files.upsert(parts.join(files_to_stage, ["archive_id", "member_no"]))
            self.member_lists.upsert(member_lists)

    def report(self) -> DataFrame:
        """Return every member with its ``state``: ``directory``, ``staged`` or ``replaced``."""
        state_conditions = {
            "directory": "size IS NULL",
            "staged": struct(*_ARRIVAL_COLUMNS) == col("staged"),
            "replaced": "true",
        }
        entries = _explode_members(self.member_lists.read_or_empty())
        return skew_safe_join(entries, self._staged(), *_FILE_KEY, how="left").select(
            *LEDGER_KEY,
            *("member_no", "archive_id", "zip_path", "member", "size", "sha256"),
            first_matching_label(state_conditions).alias("state"),
        )

    def _staged(self) -> DataFrame:
        first_parts = self.files.read_or_empty().filter("part_no = 0")
        return first_parts.select(*_FILE_KEY, struct(*_ARRIVAL_COLUMNS).alias("staged"))
