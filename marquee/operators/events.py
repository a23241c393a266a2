"""Live event logs: request parsing, validation, user and session state,
window counts, popularity and the inputs of online user vectors.

Every state table is a grouped aggregate over the log (``max`` over structs
picks "the row with the greatest id"), so the batch and the streaming forms
share one definition and aggregate partially before each shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.times import parse_iso_time, snapshot_version_time
from marquee.functions.vectors import is_dense, parse_vector_text, weighted_mean_from_sums, weighted_sum_aggs

REQUEST_LISTS = "struct<auth_events: array<string>, user_events: array<string>>"
AUTH_TYPES = ["login", "logout"]
INTEGER_KINDS = ["BIGINT", "INT", "SMALLINT", "TINYINT"]
NUMBER_KINDS = INTEGER_KINDS + ["DOUBLE", "FLOAT"]
NUMERIC_TEXT = "^\\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\\s*$"

PARSED_COLUMNS = ["request_id", "kind", "position", "user_id", "movie_id", "session_id",
                  "event_type", "event_time", "watch_duration_seconds", "metadata_json"]


def _kind(item: Column, key: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(item, f"$.{key}", "variant"))


def _json_int(item: Column, key: str) -> Column:
    """A JSON integer, or a string of decimal digits, as a long; else null."""
    kind = _kind(item, key)
    text = F.try_variant_get(item, f"$.{key}", "string")
    return (F.when(kind.isin(*INTEGER_KINDS), F.try_variant_get(item, f"$.{key}", "bigint"))
             .when((kind == "STRING") & text.rlike("^[0-9]+$"), text.try_cast("bigint")))


def _json_str(item: Column, key: str) -> Column:
    return F.when(_kind(item, key) == "STRING", F.try_variant_get(item, f"$.{key}", "string"))


def _json_number(item: Column, key: str) -> Column:
    kind = _kind(item, key)
    text = F.try_variant_get(item, f"$.{key}", "string")
    return (F.when(kind.isin(*NUMBER_KINDS) | kind.startswith("DECIMAL"),
                   F.try_variant_get(item, f"$.{key}", "double"))
             .when((kind == "STRING") & text.rlike(NUMERIC_TEXT), F.trim(text).try_cast("double")))


def is_json_object(body: Column) -> Column:
    return F.coalesce(F.schema_of_variant(F.try_parse_json(body)).startswith("OBJECT"), F.lit(False))


def parse_event_batches(requests: DataFrame) -> DataFrame:
    """One typed row per auth or watch item of each readable request body."""
    lists = F.from_json(F.col("body"), REQUEST_LISTS)
    readable = requests.where(is_json_object(F.col("body"))).select(
        "request_id", "received_at", lists.alias("l"))

    def tagged(col: str, kind: str) -> Column:
        items = F.coalesce(F.col(f"l.{col}"), F.array().cast("array<string>"))
        return F.transform(items, lambda x, i: F.struct(F.lit(kind).alias("kind"), i.alias("position"),
                                                        x.alias("text")))

    items = readable.select("request_id", "received_at",
                            F.explode(F.concat(tagged("auth_events", "auth"),
                                               tagged("user_events", "watch"))).alias("e"))
    v = F.try_parse_json(F.col("e.text"))
    is_auth = F.col("e.kind") == "auth"
    metadata = F.get_json_object(F.col("e.text"), "$.metadata_json")
    return items.select(
        "request_id", "received_at", F.col("e.kind").alias("kind"),
        F.col("e.position").cast("int").alias("position"),
        _json_int(v, "user_id").alias("user_id"),
        F.when(~is_auth, _json_int(v, "movie_id")).alias("movie_id"),
        _json_str(v, "session_id").alias("session_id"),
        F.when(is_auth, _json_str(v, "event_type")).otherwise(F.lit("finish")).alias("event_type"),
        F.when(_kind(v, "event_time") == "STRING",
               parse_iso_time(F.try_variant_get(v, "$.event_time", "string"))).alias("event_time"),
        F.when(~is_auth, _json_number(v, "watch_duration_seconds")).alias("watch_duration_seconds"),
        F.when(is_auth, F.coalesce(F.when(metadata != "null", metadata), F.lit("{}"))).alias("metadata_json"))


def arrival_key() -> Column:
    """Arrival order of parsed events: time received, request, auth before watch, position."""
    return F.struct(F.col("received_at"), F.col("request_id"),
                    F.when(F.col("kind") == "auth", 0).otherwise(1).alias("k"), F.col("position"))


def validate_events(parsed: DataFrame, requests: DataFrame,
                    prior_owners: DataFrame | None = None) -> DataFrame:
    """Accept or reject every parsed event (and every unreadable body) with a reason.

    Checks in order: missing_field, bad_event_type, negative_duration,
    session_owner (a login or watch on a session owned by another user; the
    owner is the user of the session's earliest login or watch that passed
    the earlier checks) and unknown_session (a logout with no earlier such
    login or watch). ``prior_owners`` (session_id, owner_user_id) carries
    owners established by earlier batches of a stream.
    """
    is_auth = F.col("kind") == "auth"
    missing = (F.col("user_id").isNull() | F.col("session_id").isNull() | F.col("event_time").isNull()
               | (~is_auth & (F.col("movie_id").isNull() | F.col("watch_duration_seconds").isNull())))
    bad_type = is_auth & ~F.coalesce(F.col("event_type").isin(*AUTH_TYPES), F.lit(False))
    negative = ~is_auth & (F.col("watch_duration_seconds") < 0)
    early = (F.when(missing, "missing_field").when(bad_type, "bad_event_type")
              .when(negative, "negative_duration"))
    staged = parsed.withColumn("__early", early).withColumn("__arrival", arrival_key())
    opener = F.col("__early").isNull() & (~is_auth | (F.col("event_type") == "login"))
    owners = (staged.where(opener)
                    .groupBy("session_id")
                    .agg(F.min(F.struct(F.col("__arrival").alias("a"), F.col("user_id").alias("u"))).alias("__o")))
    owners = owners.select("session_id", F.col("__o.u").alias("__owner"), F.col("__o.a").alias("__first"))
    if prior_owners is not None:
        owners = (owners.join(prior_owners.select("session_id", F.col("owner_user_id").alias("__prior")),
                              "session_id", "full_outer")
                        .select("session_id", F.coalesce("__prior", "__owner").alias("__owner"),
                                F.when(F.col("__prior").isNotNull(), F.lit(None)).otherwise(F.col("__first"))
                                 .alias("__first"),
                                F.col("__prior").isNotNull().alias("__known")))
    else:
        owners = owners.withColumn("__known", F.lit(False))
    joined = staged.join(owners, "session_id", "left")
    is_logout = is_auth & (F.col("event_type") == "logout")
    wrong_owner = ~is_logout & F.col("__owner").isNotNull() & (F.col("__owner") != F.col("user_id"))
    unknown = is_logout & ~F.coalesce(F.col("__known"), F.lit(False)) & (
        F.col("__first").isNull() | (F.col("__first") > F.col("__arrival")))
    reason = F.coalesce(F.col("__early"),
                        F.when(wrong_owner, "session_owner").when(unknown, "unknown_session"))
    decided = joined.withColumn("reject_reason", reason)
    bad = (requests.where(~is_json_object(F.col("body")))
                   .select("request_id", "received_at", F.lit(None).cast("string").alias("kind"),
                           F.lit(None).cast("int").alias("position"),
                           *[F.lit(None).cast(t).alias(c) for c, t in
                             [("user_id", "bigint"), ("movie_id", "bigint"), ("session_id", "string"),
                              ("event_type", "string"), ("event_time", "timestamp"),
                              ("watch_duration_seconds", "double"), ("metadata_json", "string")]],
                           F.lit("bad_body").alias("reject_reason")))
    return decided.select("request_id", "received_at", *PARSED_COLUMNS[1:], "reject_reason").unionByName(bad)


def session_owners(decided: DataFrame) -> DataFrame:
    """Owner of each session among accepted logins and watches (earliest arrival wins)."""
    opener = (F.col("reject_reason").isNull()
              & ((F.col("kind") == "watch") | (F.col("event_type") == "login")))
    return (decided.where(opener).groupBy("session_id")
                   .agg(F.min(F.struct(arrival_key().alias("a"), F.col("user_id").alias("u"))).alias("o"))
                   .select("session_id", F.col("o.u").alias("owner_user_id")))


def _log_union(auth: DataFrame, watch: DataFrame) -> DataFrame:
    a = auth.select(F.lit("auth").alias("kind"), F.col("auth_event_id").alias("id"), "user_id",
                    "session_id", "event_type", "event_time", "created_at",
                    F.lit(None).cast("double").alias("duration"))
    w = watch.select(F.lit("watch").alias("kind"), F.col("event_id").alias("id"), "user_id",
                     "session_id", "event_type", "event_time", "created_at",
                     F.col("watch_duration_seconds").alias("duration"))
    return a.unionByName(w)


def user_state(auth: DataFrame, watch: DataFrame) -> DataFrame:
    """Per user: login count, last login, first and last seen (last arrival wins)."""
    events = _log_union(auth, watch)
    is_auth = F.col("kind") == "auth"
    is_login = is_auth & (F.col("event_type") == "login")

    def last(cond: Column) -> Column:
        return F.max(F.when(cond, F.struct("id", "event_time")))

    agg = events.groupBy("user_id").agg(
        F.count_if(is_login).cast("int").alias("login_count"),
        last(is_login).alias("__login"), last(is_auth).alias("__auth"), last(~is_auth).alias("__watch"),
        F.min("event_time").alias("first_seen_at"))
    return agg.select("user_id", "login_count", F.col("__login.event_time").alias("last_login_at"),
                      "first_seen_at",
                      F.greatest(F.col("__auth.event_time"), F.col("__watch.event_time")).alias("last_seen_at"))


def session_state(auth: DataFrame, watch: DataFrame) -> DataFrame:
    """Per session: owner, status, start, end, watch count and time, last watch."""
    auth_keyed = auth.withColumn("session_id", F.coalesce(
        F.col("session_id"),
        F.concat(F.lit("fallback-"), F.col("user_id").cast("string"), F.lit("-"),
                 F.col("auth_event_id").cast("string"))))
    events = _log_union(auth_keyed, watch.where(F.col("session_id").isNotNull()))
    is_auth = F.col("kind") == "auth"
    is_watch = ~is_auth
    is_login = is_auth & (F.col("event_type") == "login")
    opener = is_login | is_watch
    agg = events.groupBy("session_id").agg(
        F.count_if(opener).alias("__openers"),
        F.max(F.when(is_login, F.struct("id", "user_id"))).alias("__login"),
        F.min(F.when(is_watch, F.struct("id", "user_id"))).alias("__first_watch"),
        F.min(F.when(opener, F.struct("created_at", F.when(is_auth, 0).otherwise(1).alias("k"),
                                      "id", "event_time"))).alias("__start"),
        F.max(F.when(is_auth, F.struct("id", "event_type", "event_time"))).alias("__last_auth"),
        F.count_if(is_watch).cast("int").alias("event_count"),
        F.coalesce(F.sum(F.when(is_watch, F.col("duration"))), F.lit(0.0)).alias("total_watch_duration_seconds"),
        F.max(F.when(is_watch, F.struct("id", "event_time"))).alias("__last_watch"))
    closed = F.coalesce(F.col("__last_auth.event_type") == "logout", F.lit(False))
    return agg.where(F.col("__openers") > 0).select(
        "session_id",
        F.coalesce(F.col("__login.user_id"), F.col("__first_watch.user_id")).alias("user_id"),
        F.when(closed, "closed").otherwise("active").alias("status"),
        F.col("__start.event_time").alias("session_start_time"),
        F.when(closed, F.col("__last_auth.event_time")).alias("session_end_time"),
        F.col("__last_watch.event_time").alias("last_event_time"),
        "event_count", "total_watch_duration_seconds")


def watch_window_stats(watch: DataFrame, minutes: int = 5, short: float = 10.0) -> DataFrame:
    """Tumbling event-time windows of finished watches: total and short-watch counts.

    Spark's windows align to the epoch, which equals hour alignment when the
    length divides sixty minutes; other lengths are aligned with ``date_trunc``.
    """
    finished = watch.where(F.col("event_type") == "finish")
    if 60 % minutes == 0:
        win = F.window("event_time", f"{minutes} minutes")
        keyed = finished.withColumn("__w", win)
        start, end = F.col("__w.start"), F.col("__w.end")
    else:
        hour = F.date_trunc("hour", F.col("event_time"))
        offset = F.floor((F.unix_micros(F.col("event_time")) - F.unix_micros(hour)) / (minutes * 60_000_000))
        keyed = finished.withColumn("__w", F.struct(
            F.timestamp_micros(F.unix_micros(hour) + offset * minutes * 60_000_000).alias("start")))
        start = F.col("__w.start")
        end = start + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))
    agg = keyed.groupBy(start.alias("window_start_time"), end.alias("window_end_time")).agg(
        F.count(F.lit(1)).alias("total_count"),
        F.count_if(F.col("watch_duration_seconds") < short).cast("long").alias("abnormal_count"))
    return agg


def popular_items(watch: DataFrame, k: int = 50) -> DataFrame:
    """The k movies with most watch seconds (then most watches, then smallest id)."""
    per_movie = watch.groupBy("movie_id").agg(F.sum("watch_duration_seconds").alias("score"),
                                              F.count(F.lit(1)).alias("__count"))
    order = [F.col("score").desc(), F.col("__count").desc(), F.col("movie_id").asc()]
    top = per_movie.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_position"),
                      "movie_id", "score")


def offset_before(watch: DataFrame, cutoff: str) -> Column:
    """The greatest event_id that arrived before ``cutoff`` (0 if none), as a scalar."""
    return watch.where(F.col("created_at") < F.lit(cutoff).cast("timestamp")) \
                .agg(F.coalesce(F.max("event_id"), F.lit(0)).alias("o")).scalar()


def affected_users(watch: DataFrame, offset: Column | int) -> DataFrame:
    """Users with at least one event past the log offset."""
    off = offset if isinstance(offset, Column) else F.lit(offset)
    return watch.where(F.col("event_id") > off).select("user_id").distinct()


def recent_history(watch: DataFrame, as_of: str | None, hours: int = 720, k: int = 200) -> DataFrame:
    """Each user's k newest events (time desc, id desc) no older than ``as_of - hours``.

    The per-user cut is a ranked window limit, applied before the shuffle too.
    """
    rows = watch
    if as_of is not None:
        bound = F.lit(as_of).cast("timestamp") - F.make_dt_interval(F.lit(0), F.lit(hours))
        rows = rows.where(F.col("event_time") >= bound)
    w = Window.partitionBy("user_id").orderBy(F.col("event_time").desc(), F.col("event_id").desc())
    ranked = rows.withColumn("recency_rank", F.row_number().over(w)).where(F.col("recency_rank") <= k)
    return ranked.select("user_id", F.col("recency_rank").cast("int"), "event_id", "movie_id",
                         "event_time", "watch_duration_seconds")


def watch_weighted_vectors(history: DataFrame, items: DataFrame, width: int = 32,
                           floor: float = 30.0) -> DataFrame:
    """Mean of watched movies' vectors weighted by ``max(duration, floor)``."""
    joined = history.join(items.select("movie_id", F.col("embedding").alias("__v")), "movie_id", "left")
    has = F.col("__v").isNotNull()
    w = F.when(has, F.greatest(F.col("watch_duration_seconds"), F.lit(floor))).otherwise(F.lit(0.0))
    agg = joined.withColumn("__w", w).groupBy("user_id").agg(
        *weighted_sum_aggs("__v", "__w", width, "e"),
        F.count_if(has).alias("__used"),
        F.count(F.lit(1)).cast("int").alias("source_event_count"),
        F.max("event_id").alias("source_event_max_id"))
    return agg.where(F.col("__used") > 0).select(
        "user_id", weighted_mean_from_sums("e", width, 0.0).alias("embedding"),
        "source_event_count", "source_event_max_id")


def usable_snapshots(snapshots: DataFrame, width: int = 32) -> DataFrame:
    """Snapshot rows with a readable version and a dense vector; copies collapse."""
    parsed = snapshots.select("user_id", "version", snapshot_version_time("version").alias("version_time"),
                              parse_vector_text("embedding").alias("embedding"))
    return (parsed.where(F.col("version_time").isNotNull() & is_dense("embedding", width))
                  .dropDuplicates(["user_id", "version"]))


def current_user_vectors(snapshots: DataFrame, width: int = 32) -> DataFrame:
    """Each user's usable vector with the latest version time."""
    latest = (usable_snapshots(snapshots, width).groupBy("user_id")
              .agg(F.max(F.struct("version_time", "version", "embedding")).alias("s")))
    return latest.select("user_id", F.col("s.version").alias("version"), F.col("s.embedding").alias("embedding"))
