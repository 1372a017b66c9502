"""Point-in-time matching of captured URLs against blocklists and allowlists.

Dated additions and removals are converted to validity intervals. Each capture is exploded into the few entry keys that
could match it, then equi-joined to the entries valid on its capture date. Implemented entirely in Spark SQL.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.operators.skew import salted_join
from hazeline.workspace import materialize_to_parquet

ALLOW, BLOCK = "allow", "block"

# An optional scheme and user, the host, an optional port, and the path up to any query or fragment.
_URL_PATTERN = (
    r"(?s)^\s*+(?:[a-z][a-z0-9+.-]*+://|//)?+(?:[^/?#]*@)?+"
    r"(\[[^\]/]*\]|[^/?#:\s]*+)(?::[0-9]*+)?(/[^?#]*+)?(?:[?#].*|\s*+)$"
)
_MICROS_PER_DAY = 86_400_000_000


def with_url_parts(df: DataFrame, column: str, depth: int = 2**31 - 1) -> DataFrame:
    """Add a URL's host ``labels`` and path ``segments``, normalised so that equivalent URLs compare equal.

    Drops the scheme, user, port, query and fragment, lowercases, decodes percent-escapes and resolves empty and dot
    segments. Invalid URLs have no labels. The full path is resolved before it is truncated to ``depth`` segments.
    """
    url = F.lower(F.translate(F.coalesce(F.col(column), F.lit("")), "\\", "/"))
    path = F.rtrim(F.regexp_extract(url, _URL_PATTERN, 2))
    decoded = F.lower(
        F.coalesce(F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2b"))), path)
    )

    def resolve_segment(acc: Column, segment: Column) -> Column:
        level = F.greatest(
            acc["level"] + F.when(segment == "..", -1).otherwise(1), F.lit(0)
        )
        stack = F.slice(
            F.array_append(acc["kept"], segment), 1, F.least(level, F.lit(depth))
        )
        return F.struct(level.alias("level"), stack.alias("kept"))

    segments = F.array_remove(F.array_remove(F.split(decoded, "/"), ""), ".")
    root = F.struct(
        F.lit(0).alias("level"), F.array().cast("array<string>").alias("kept")
    )
    resolved = F.aggregate(segments, root, resolve_segment)["kept"]
    return df.withColumns(
        {
            "labels": F.array_remove(
                F.split(F.regexp_extract(url, _URL_PATTERN, 1), r"\."), ""
            ),
            "segments": F.when(decoded.contains(".."), resolved).otherwise(
                F.slice(segments, 1, depth)
            ),
        }
    )


def _entry_key(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def build_validity_intervals(changes: DataFrame) -> DataFrame:
    """Convert list changes to (list_name, action, entry, valid_from, valid_to), with ``valid_to`` exclusive or null.

    Each change has a ``list_name``, that list's ``action`` ('block' or 'allow'), an ``entry``, an effective ``day`` and
    a ``listed`` flag. An entry is a host with an optional path, and also matches subdomains and subpaths. Changes are
    idempotent, and an addition takes precedence over a removal on the same day. A change with a null day applies from
    the earliest date. Changes with no host, an unknown action or a null ``listed`` are ignored.
    """
    day = F.coalesce(F.col("day").cast("date"), F.lit("0001-01-01").cast("date")).alias(
        "day"
    )
    rows = with_url_parts(
        changes.select("list_name", "action", "entry", day, "listed"), "entry"
    )
    rows = rows.withColumn("labels", F.array_remove("labels", "*"))
    rows = rows.filter(
        (F.size("labels") > 0)
        & F.col("action").isin(ALLOW, BLOCK)
        & F.col("listed").isNotNull()
    )
    keys = ["list_name", "action", "entry"]
    rows = rows.withColumn("entry", _entry_key(F.col("labels"), F.col("segments")))
    # Aggregate to one row per entry per day to bound the window partition size, however often an entry changes.
    daily = rows.groupBy(*keys, "day").agg(F.max("listed").alias("listed"))
    window = Window.partitionBy(*keys).orderBy("day")
    transitions = daily.withColumn(
        "before", F.lag("listed", default=False).over(window)
    ).filter("listed != before")
    intervals = transitions.withColumn("valid_to", F.lead("day").over(window)).filter(
        "listed"
    )
    return intervals.select(*keys, F.col("day").alias("valid_from"), "valid_to")


def apply_url_lists(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Match each capture (``page_id``, ``url``, ``fetched_at``) against the entries valid on its UTC date.

    Matches are ranked by longest host, longest path, 'allow' before 'block', and finally list name. Adds the
    ``verdict`` ('blocked', 'allowed' or 'unlisted'), ``kept``, and the best match's ``list_name``, ``entry``,
    ``valid_from`` and ``valid_to``. See ``build_validity_intervals`` for the format of ``changes``.

    URLs that are null or have no host are 'invalid' and not kept. Captures with a null timestamp use the latest state
    of the lists. Rows are deduplicated, and null ids stay null. Other columns are ignored, and empty input produces
    empty output.
    """
    entry = F.col("entry")
    day_cols = {
        "first_day": F.unix_date("valid_from"),
        "end_day": F.unix_date("valid_to"),
    }
    specificity_cols = {
        "n_labels": F.size(F.split(F.substring_index(entry, "/", 1), r"\.")),
        "depth": F.size(F.split(entry, "/")) - 1,
    }
    intervals = materialize_to_parquet(
        build_validity_intervals(changes)
        .withColumns(day_cols | specificity_cols)
        .drop("valid_from", "valid_to")
    )

    capture_key = ["page_id", "url", "fetched_at"]
    rows = captures.select(
        "page_id", F.col("url").cast("string"), F.col("fetched_at").cast("timestamp")
    ).distinct()
    micros = F.unix_micros("fetched_at")
    day = F.coalesce(
        (micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / _MICROS_PER_DAY,
        F.lit(float("inf")),
    )
    min_labels, max_labels, max_depth = intervals.agg(
        F.min("n_labels"), F.max("n_labels"), F.max("depth")
    ).first()
    entries = F.explode_outer(
        _candidate_entry_keys(min_labels or 1, max_labels or 1)
    ).alias("entry")
    parsed = with_url_parts(rows, "url", max_depth or 0)
    lookups = parsed.select(
        *capture_key, (F.size("labels") > 0).alias("has_host"), entries
    )
    is_active = (F.col("first_day") <= day) & (
        F.col("end_day").isNull() | (day < F.col("end_day"))
    )
    matches = salted_join(
        materialize_to_parquet(lookups),
        intervals,
        ["entry"],
        capture_key,
        "left",
        is_active,
    )

    rank = F.struct(
        -F.col("n_labels"),
        -F.col("depth"),
        "action",
        "list_name",
        "entry",
        "first_day",
        "end_day",
    )
    best_matches = matches.groupBy(*capture_key, "has_host").agg(
        F.min(F.when(F.col("action").isNotNull(), rank)).alias("best")
    )
    action = F.col("best.action")
    verdict = (
        F.when(~F.col("has_host"), "invalid")
        .when(action == BLOCK, "blocked")
        .when(action == ALLOW, "allowed")
    )
    return best_matches.select(
        *capture_key,
        verdict.otherwise("unlisted").alias("verdict"),
        (F.col("has_host") & ~action.eqNullSafe(BLOCK)).alias("kept"),
        "best.list_name",
        "best.entry",
        F.date_from_unix_date("best.first_day").alias("valid_from"),
        F.date_from_unix_date("best.end_day").alias("valid_to"),
    )


def _candidate_entry_keys(min_labels: int, max_labels: int) -> Column:
    """Build join keys from every host suffix of ``min_labels`` to ``max_labels`` labels and every path prefix."""
    labels = F.col("labels")
    segments = F.col("segments")

    def build_suffix_keys(count: Column) -> Column:
        depths = F.sequence(F.lit(0), F.size(segments))
        return F.transform(
            depths,
            lambda depth: _entry_key(
                F.slice(labels, -count, count), F.slice(segments, 1, depth)
            ),
        )

    label_counts = F.sequence(
        F.lit(min_labels), F.least(F.size(labels), F.lit(max_labels))
    )
    return F.when(
        F.size(labels) >= min_labels,
        F.flatten(F.transform(label_counts, build_suffix_keys)),
    )
