"""Row-by-row Python references for queries SQL cannot express, each named after its query."""

import csv
import datetime as dt
import hashlib
import html
import io
import json
import re
import zipfile
import zlib
from collections import Counter
from itertools import groupby
from operator import itemgetter
from urllib.parse import urljoin, urlsplit

from candlelake.schemas import BAR_FIELDS, LEDGER_ENTRY, RAW_FIELDS

ledger_key = itemgetter("feed", "date_str")


def _parse_date(text, date_format):
    try:
        return dt.datetime.strptime(text, date_format).date()
    except ValueError:
        return None


def _read_zip_members(content):
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        return [(info.filename, archive.read(info)) for info in archive.infolist()]
    except (zipfile.BadZipFile, zlib.error):
        return None


def archive_members(tables):
    rows = []
    for archive in tables.rows("archives"):
        members = _read_zip_members(archive["content"])
        metadata = {
            "ok": members is not None,
            "members": [name for name, _ in members or ()],
            "members_count": None if members is None else len(members),
            "sha256": hashlib.sha256(archive["content"]).hexdigest(),
            "size": len(archive["content"]),
        }
        rows.append(archive | metadata)
    return rows


def stream_archive_intake(tables):
    archives = sorted(
        archive_members(tables), key=itemgetter("sha256", "landed_at", "archive_id")
    )
    rows = []
    for _, (first, *duplicates) in groupby(archives, key=itemgetter("sha256")):
        arrival = {
            "first_archive_id": first["archive_id"],
            "first_landed_at": first["landed_at"],
        }
        rows.append(first | arrival | {"deliveries": 1 + len(duplicates)})
    return rows


def unzip_archives(tables):
    rows = []
    for archive in tables.rows("archives"):
        members = _read_zip_members(archive.pop("content"))
        if members is None:
            rows.append(
                dict(archive, member_no=0, line_no=0, member=None, line=None, ok=False)
            )
        for member_no, (name, data) in enumerate(members or (), start=1):
            lines = re.split("\r?\n", data.decode("utf-8-sig", "replace"))
            member = dict(archive, member_no=member_no, member=name, ok=True)
            for line_no, line in enumerate(lines if lines[-1] else lines[:-1], start=1):
                rows.append(dict(member, line_no=line_no, line=line))
    return rows


def _split_csv_line(line):
    """Return the fields of a CSV line and whether it has an unclosed quote."""
    records = list(csv.reader([line, "next"]))
    return next(csv.reader([line])) or [""], len(records) == 1


def normalize_headers(tables):
    rows = []
    aliases = dict(zip(RAW_FIELDS, BAR_FIELDS))
    for row in unzip_archives(tables):
        if row["line_no"] == 1 and re.search(
            r"(Upto|[Hh]istorical)[^/]*\.csv\Z", row["member"]
        ):
            names = [
                re.sub("[<>]", "", name.strip().lower())
                for name in _split_csv_line(row["line"])[0]
            ]
            names = [aliases.get(name, name) for name in names]
            missing = [name for name in BAR_FIELDS if name not in names]
            extra = [name for name in names if name not in BAR_FIELDS]
            rows.append(
                dict(
                    row,
                    column_names=names,
                    missing=missing,
                    extra=extra,
                    usable=not missing,
                )
            )
    return rows


def scan_bars_csv(tables):
    member_key = itemgetter("archive_id", "member_no")
    headers = {
        member_key(h): h["column_names"]
        for h in normalize_headers(tables)
        if h["usable"]
    }
    rows = []
    for row in unzip_archives(tables):
        if (
            (names := headers.get(member_key(row)))
            and row["line_no"] > 1
            and row["line"]
        ):
            fields, has_unclosed_quote = _split_csv_line(row["line"])
            if has_unclosed_quote or len(fields) != len(names):
                rows.append(
                    dict(row, **dict.fromkeys(BAR_FIELDS), extras=None, malformed=True)
                )
            else:
                bar_values = {
                    name: fields[names.index(name)] or None for name in BAR_FIELDS
                }
                extra_fields = [
                    (n, value) for n, value in zip(names, fields) if n not in BAR_FIELDS
                ]
                extras = [f"{name}={value}" for name, value in extra_fields]
                rows.append(
                    dict(
                        row,
                        **bar_values,
                        extras=extras,
                        further=extra_fields,
                        malformed=False,
                    )
                )
    return rows


def _valid_bars(tables, records):
    """Return each valid bar with its source ``record``. A higher ``line_no`` takes precedence."""

    def precedence_key(record):
        date_match = re.search(
            r"Upto(\d\d\.\d\d\.\d{4})", record["member"].split("/")[-1]
        )
        date = date_match and _parse_date(date_match[1], "%d.%m.%Y")
        arrival_order = itemgetter("landed_at", "archive_id", "member_no", "line_no")(
            record
        )
        return date is not None, date, arrival_order

    records = sorted(records, key=precedence_key)
    raw_bars = [
        dict(
            zip(RAW_FIELDS, itemgetter(*BAR_FIELDS)(record)), file_id=0, line_no=line_no
        )
        for line_no, record in enumerate(records, start=1)
    ]
    cleaned_bars = (
        tables.replacing("raw_bars", raw_bars)
        .stated("clean_bars")
        .sort_by("line_no")
        .to_pylist()
    )
    return [dict(bar, record=records[bar["line_no"] - 1]) for bar in cleaned_bars]


def _build_expected_lake(tables, stored_bars, records):
    """Append valid ``records`` to ``stored_bars`` in ascending precedence and enrich the result."""
    max_row_id = max((bar["row_id"] for bar in stored_bars), default=0)
    new_bars = [
        dict(bar, row_id=max_row_id + bar["line_no"])
        for bar in _valid_bars(tables, records)
    ]
    return tables.replacing("stored_bars", stored_bars + new_bars).stated("enrich_bars")


def ingest_zip_archives(tables):
    return _build_expected_lake(tables, [], scan_bars_csv(tables))


def ingest_extra_columns(tables):
    bars = _valid_bars(tables, scan_bars_csv(tables))
    latest_records = {(bar["symbol"], bar["date"]): bar["record"] for bar in bars}
    date_counts = Counter(symbol for symbol, _ in latest_records)
    return [
        dict(
            record,
            symbol=symbol,
            date=date,
            position=position,
            name=name,
            value=value or None,
        )
        for (symbol, date), record in latest_records.items()
        for position, (name, value) in enumerate(record["further"], start=1)
        if date_counts[symbol] >= 20
    ]


def stage_fetched_archives(tables):
    contents = {
        archive["archive_id"]: archive["content"] for archive in tables.rows("archives")
    }
    runs = [run for run in ledger_status(tables) if run["status"] == "downloaded"]
    rows, staged = [], {}
    for run in sorted(runs, key=itemgetter("started_at", "run_id")):
        for member_no, (name, data) in enumerate(
            _read_zip_members(contents[run["archive_id"]]), start=1
        ):
            row = dict(
                run,
                member_no=member_no,
                zip_path=run["path"],
                member=name,
                content=data,
            )
            if name.endswith("/"):
                row.update(size=None, sha256=None, state="directory")
            else:
                row.update(
                    size=len(data),
                    sha256=hashlib.sha256(data).hexdigest(),
                    state="staged",
                )
                staged.get((run["feed"], name), {})["state"] = "replaced"
                staged[run["feed"], name] = row
            rows.append(row)
    return rows


def daily_refresh(tables):
    downloaded_ids = {
        row["archive_id"]
        for row in ledger_status(tables)
        if row["status"] == "downloaded"
    }
    records = [
        record
        for record in scan_bars_csv(tables)
        if record["archive_id"] in downloaded_ids
    ]
    return _build_expected_lake(tables, tables.rows("stored_bars"), records)


def extract_archive_links(tables):
    anchor_pattern = r"""(?i)<a\s(?:(?:[^>"']|"[^"]*"|'[^']*')*?\s)??href\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)"""
    links = {}
    for page in tables.rows("listing_pages"):
        visible_html = re.sub(
            r"(?is)<!--.*?(-->|\Z)|<script.*?</script>", "", page["html"] or ""
        )
        for raw_href in re.findall(anchor_pattern, visible_html):
            href = html.unescape(raw_href.strip("\"'"))
            link = href if href.startswith("http") else urljoin(page["url"], href)
            for digits in re.findall("Upto([0-9]{8})", href):
                date = _parse_date(digits, "%d%m%Y")
                if date and "SolieuGD" in href and link.endswith(".zip"):
                    links.setdefault(
                        (page["page_id"], date.isoformat().replace("-", "")), link
                    )
    return [
        dict(page_id=page, date_str=date, link=link)
        for (page, date), link in links.items()
    ]


def _archive_name(row):
    name = urlsplit(row["url"] or "").path.split("/")[-1]
    return (
        name
        if name.endswith(".zip")
        else f"{row['feed']}.SolieuGD.Upto{row['date_str']}.zip"
    )


def archive_name_from_url(tables):
    return [
        dict(row, archive_name=_archive_name(row))
        for row in tables.rows("download_ledger")
    ]


def resolve_source_urls(tables):
    links = {
        (r["page_id"], r["date_str"]): r["link"] for r in extract_archive_links(tables)
    }
    pages = sorted(
        tables.rows("listing_pages"), key=itemgetter("fetched_at", "page_id")
    )
    runs = {run["run_id"]: run for run in tables.rows("download_runs")}
    rows = []
    for key_row in tables.stated("snapshot_date_keys").to_pylist():
        run, feed, day = runs[key_row["run_id"]], key_row["feed"], key_row["date_str"]
        if day is None:
            continue
        prior_pages = [
            p
            for p in pages
            if p["feed"] == feed and p["fetched_at"] <= run["started_at"]
        ]
        link = (
            prior_pages
            and run["use_pages"] is not False
            and links.get((prior_pages[-1]["page_id"], day))
        )
        name = f"{feed}.SolieuGD.Upto{day[6:]}{day[4:6]}{day[:4]}.zip"
        url = link or f"https://files.{feed}.example/data/{day}/{name}"
        row = dict(run, date_str=day, url=url, source="page" if link else "template")
        rows.append(dict(row, archive_name=_archive_name(row)))
    return sorted(rows, key=itemgetter("feed", "date_str", "started_at", "run_id"))


def _decide_download(run, entry, file_exists):
    if entry is None:
        return "new"
    if not file_exists(entry["path"]):
        return "file_missing"
    for name in ("etag", "last_modified"):
        if run[name] and run[name] == entry[name]:
            return name
    length = run["content_length"] or ""
    same_size = (
        length.isascii() and length.isdigit() and 0 < int(length) == entry["size"]
    )
    return "size" if same_size else "changed"


def _simulate_fetch(run, archive):
    headers = {name: run[name] for name in ("url", "etag", "last_modified")}
    entry = dict.fromkeys(LEDGER_ENTRY) | headers
    if run["fetch_error"] is not None or archive is None:
        return dict(entry, status="failed", note=run["fetch_error"])
    entry |= {name: archive[name] for name in ("sha256", "size", "members_count")}
    entry |= {
        "path": f"staging/Data/{run['archive_name']}",
        "downloaded_at": run["started_at"],
    }
    if archive["ok"]:
        return dict(entry, status="downloaded")
    return dict(entry, status="failed", note="extract_failed")


def _apply_runs(tables, runs):
    archives = {row["archive_id"]: row for row in archive_members(tables)}
    inventory = {row["path"] for row in tables.rows("file_inventory")}
    ledger = {ledger_key(row): row for row in tables.rows("download_ledger")}
    rows = []
    for key, attempts in groupby(runs, key=ledger_key):
        entry, fetched_paths = ledger.get(key), set()
        for step, run in enumerate(attempts, start=1):
            reason = _decide_download(
                run, entry, lambda path: path in inventory or path in fetched_paths
            )
            if reason in ("etag", "last_modified", "size"):
                entry = dict(entry, status="skipped")
            else:
                entry = _simulate_fetch(run, archives.get(run["archive_id"]))
                fetched_paths |= {entry["path"]} - {None}
            rows.append(run | entry | {"step": step, "reason": reason})
    return rows


def replay_download_runs(tables):
    return _apply_runs(tables, resolve_source_urls(tables))


def ledger_status(tables):
    latest_runs = {ledger_key(run): run for run in resolve_source_urls(tables)}
    return _apply_runs(tables, latest_runs.values())


def sync_download_ledger(tables):
    rows = tables.rows("download_ledger") + ledger_status(tables)
    return list({ledger_key(row): row for row in rows}.values())


upsert_download_ledger = sync_download_ledger


def _cast_value(value, kind):
    if kind in ("int", "bigint"):
        limit = 2 ** (31 if kind == "int" else 63)
        return value if type(value) is int and -limit <= value < limit else None
    if not isinstance(value, str) or kind == "string":
        return value if isinstance(value, str) else None
    try:
        timestamp = dt.datetime.fromisoformat(value)
    except ValueError:
        return None
    return None if timestamp.tzinfo else timestamp.replace(tzinfo=dt.UTC)


def manifest_import(tables):
    rows = []
    for manifest in tables.rows("manifests"):
        try:
            document = json.loads(manifest.pop("body") or "")
        except ValueError:
            continue
        for key, entry in document.items() if isinstance(document, dict) else ():
            if isinstance(entry, dict):
                fields = {
                    n: _cast_value(entry.get(n), kind)
                    for n, kind in LEDGER_ENTRY.items()
                }
                rows.append(dict(manifest, date_str=key, **fields))
    return rows


def manifest_ledger_drift(tables):
    manifests = sorted(
        tables.rows("manifests"), key=itemgetter("saved_at", "manifest_id")
    )
    latest_ids = {manifest["feed"]: manifest["manifest_id"] for manifest in manifests}
    entries = [
        row
        for row in manifest_import(tables)
        if row["manifest_id"] == latest_ids[row["feed"]]
    ]
    manifest = {ledger_key(row): row for row in entries}
    ledger = {ledger_key(row): row for row in tables.rows("download_ledger")}
    rows = []
    for key in manifest | ledger:
        row = dict(zip(("feed", "date_str"), key), fields=[])
        if key not in manifest or key not in ledger:
            rows.append(
                dict(row, state="only_ledger" if key in ledger else "only_manifest")
            )
        elif fields := [
            name for name in LEDGER_ENTRY if manifest[key][name] != ledger[key][name]
        ]:
            rows.append(dict(row, state="differs", fields=fields))
    return rows
