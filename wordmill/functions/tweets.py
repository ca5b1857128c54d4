"""Strict parsing of raw tweet-stream lines.

A raw stream line is usually one JSON object: a tweet, a delete notice or a
limit notice; some lines are blank, truncated or otherwise broken.  The rules:

* Parsing is strict JSON: double quotes only, no comments, no NaN, exactly one
  value with only white space around it.  Strictness is checked by parsing the
  line wrapped in ``[`` ``]``: trailing content then breaks the array, and a
  comma-joined second value makes it longer than one element.
* A **tweet** is an object with an integer ``id`` and an object ``user``
  holding an integer ``id``.  Each tweet id counts once, from its line with the
  smallest ``line_id`` (redelivered copies are dropped).
* A **delete** notice is an object with ``delete.status.id``; a **limit**
  notice is an object with a ``limit`` key.

Everything runs in the JVM through ``from_json``.  Only the fields a job asks
for are put in the parse schema, so a job that needs three fields does not
materialise the whole tweet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Strict JSON parser options.
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowUnquotedControlChars": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
}

#: Parse types of the tweet fields jobs may request (Spark DDL).  ``text`` is a
#: variant so that a JSON string can be told apart from a number or boolean.
#: ``user`` and ``entities`` are built from only the subfields a job needs.
TWEET_FIELDS = {
    "id": "bigint",
    "text": "variant",
    "lang": "string",
    "source": "string",
    "timestamp_ms": "string",
    "created_at": "string",
    "in_reply_to_status_id": "bigint",
    "in_reply_to_user_id": "bigint",
    "coordinates": "struct<type: string, coordinates: array<double>>",
    "retweeted_status": "struct<id: bigint, user: struct<id: bigint, screen_name: string>>",
    "retweet_count": "bigint",
}

#: Subfields of the nested objects, by parent field.
NESTED_FIELDS = {
    "user": {"id": "bigint", "screen_name": "string", "followers_count": "bigint", "lang": "string"},
    "entities": {"hashtags": "array<struct<text: string>>",
                 "user_mentions": "array<struct<screen_name: string, id: bigint>>",
                 "urls": "array<struct<expanded_url: string>>"},
}

#: Output columns derived from the parsed fields, and the fields each needs
#: (``parent.child`` names a subfield of a nested object).
TWEET_COLUMNS = {
    "tweet_id": ("id",),
    "user_id": ("user.id",),
    "screen_name": ("user.screen_name",),
    "followers_count": ("user.followers_count",),
    "user_lang": ("user.lang",),
    "text": ("text",),
    "lang": ("lang",),
    "source": ("source",),
    "created_at": ("timestamp_ms",),
    "hashtags": ("entities.hashtags",),
    "mention_ids": ("entities.user_mentions",),
    "urls": ("entities.urls",),
    "hashtag_entries": ("entities.hashtags",),
    "mention_entries": ("entities.user_mentions",),
    "url_entries": ("entities.urls",),
    "in_reply_to_status_id": ("in_reply_to_status_id",),
    "in_reply_to_user_id": ("in_reply_to_user_id",),
    "coordinates": ("coordinates",),
    "retweeted_id": ("retweeted_status",),
    "is_retweet": ("retweeted_status",),
}


def _schema(fields) -> str:
    """Array-of-struct DDL holding ``id``, ``user.id`` and the requested fields only."""
    fields = set(fields) | {"id", "user.id"}
    parts = []
    for name, ddl in TWEET_FIELDS.items():
        if name in fields:
            parts.append(f"`{name}`: {ddl}")
    for parent, subs in NESTED_FIELDS.items():
        chosen = [f"`{k}`: {v}" for k, v in subs.items() if f"{parent}.{k}" in fields]
        if chosen:
            parts.append(f"`{parent}`: struct<{', '.join(chosen)}>")
    return "array<struct<" + ", ".join([*parts, "_end: boolean"]) + ">>"


def _wrapped(value: Column) -> Column:
    """A line as the first element of a JSON array that ends in a marker object.

    A bracket inside the line closes the array early, and the marker is then
    missing; the parser ignores whatever follows the array.
    """
    return F.concat(F.lit("["), value, F.lit(',{"_end":true}]'))


def single_value(value: Column, fields: str) -> Column:
    """The struct of ``fields`` of a line that is one strict JSON object and nothing else."""
    arr = F.from_json(_wrapped(value), f"array<struct<{fields}, _end: boolean>>", STRICT_JSON)
    return F.when((F.size(arr) == 2) & F.get(arr, 1)["_end"], F.get(arr, 0))


def strict_tweets(value, fields=()) -> Column:
    """Array holding the parsed tweet of a line, empty when the line is not a tweet.

    Exploding this array yields zero or one row per line and evaluates the
    JSON parse exactly once; a filter on a parsed column could otherwise be
    pushed below the parse and repeat it.
    """
    v = F.col(value) if isinstance(value, str) else value
    arr = F.from_json(_wrapped(v), _schema(set(fields)), STRICT_JSON)
    return F.filter(F.when((F.size(arr) == 2) & F.get(arr, 1)["_end"], arr), lambda t: t["id"].isNotNull() & t["user"]["id"].isNotNull())


def _derive(t: Column, name: str) -> Column:
    if name == "tweet_id":
        return t["id"]
    if name == "user_id":
        return t["user"]["id"]
    if name == "screen_name":
        return t["user"]["screen_name"]
    if name == "followers_count":
        return t["user"]["followers_count"]
    if name == "user_lang":
        return t["user"]["lang"]
    if name == "text":
        return F.when(F.schema_of_variant(t["text"]) == "STRING", F.try_variant_get(t["text"], "$", "string"))
    if name == "created_at":
        return F.timestamp_millis(t["timestamp_ms"].try_cast("bigint"))
    if name == "hashtags":
        tags = F.filter(F.transform(t["entities"]["hashtags"], lambda h: F.lower(h["text"])), lambda x: x.isNotNull())
        return F.array_distinct(F.coalesce(tags, F.array().cast("array<string>")))
    if name == "mention_ids":
        ids = F.filter(F.transform(t["entities"]["user_mentions"], lambda m: m["id"]), lambda x: x.isNotNull())
        return F.array_distinct(F.coalesce(ids, F.array().cast("array<bigint>")))
    if name == "urls":
        urls = F.filter(F.transform(t["entities"]["urls"], lambda u: u["expanded_url"]), lambda x: x.isNotNull())
        return F.coalesce(urls, F.array().cast("array<string>"))
    if name.endswith("_entries"):
        return t[TWEET_COLUMNS[name][0].split(".")[0]][TWEET_COLUMNS[name][0].split(".")[1]]
    if name == "retweeted_id":
        return t["retweeted_status"]["id"]
    if name == "is_retweet":
        return t["retweeted_status"].isNotNull()
    return t[name]


def parse_tweets(lines: DataFrame, columns=("tweet_id", "user_id"), keep=("line_id",),
                 value: str = "value") -> DataFrame:
    """Every tweet line (copies included) with the requested derived columns.

    ``columns`` are names from :data:`TWEET_COLUMNS`; ``keep`` are columns of
    ``lines`` carried along (``line_id`` is needed for de-duplication).
    """
    cols = list(dict.fromkeys(["tweet_id", "user_id", *columns]))
    fields = {f for c in cols for f in TWEET_COLUMNS[c]}
    parsed = lines.select(*keep, F.explode(strict_tweets(value, fields)).alias("_t"))
    return parsed.select(*keep, *[_derive(F.col("_t"), c).alias(c) for c in cols])


def first_copies(tweet_rows: DataFrame, key: str = "tweet_id", order: str = "line_id") -> DataFrame:
    """Keep each tweet id's row with the smallest ``line_id``.

    Planned as a rank-1 window: Spark inserts a partial per-partition group
    limit before the shuffle, so redelivered copies are mostly dropped map-side
    and only one row per id and partition crosses the network.
    """
    w = Window.partitionBy(key).orderBy(order)
    return tweet_rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def tweets(lines: DataFrame, columns=("tweet_id", "user_id"), keep=("line_id",)) -> DataFrame:
    """One row per distinct tweet id, from its first line, with ``columns``."""
    keep = tuple(dict.fromkeys(["line_id", *keep]))
    return first_copies(parse_tweets(lines, columns, keep))


def classify(value) -> Column:
    """Kind of a raw line: tweet, delete, limit, other_json, blank or malformed.

    The first kind that applies wins.  Returns a struct ``(kind, tweet_id)``
    where ``tweet_id`` is the tweet's id or the deleted id, else null.
    """
    v = F.col(value) if isinstance(value, str) else value
    o = single_value(v, "id: bigint, user: struct<id: bigint>, "
                        "`delete`: struct<status: struct<id: variant>>, `limit`: variant")
    is_obj = o.isNotNull()
    tweet = is_obj & o["id"].isNotNull() & o["user"]["id"].isNotNull()
    delete = is_obj & o["delete"]["status"]["id"].isNotNull()
    limit = is_obj & o["limit"].isNotNull()
    # Any one strict JSON value: objects already pass above; other roots need
    # a generic parse, run only for lines that are not objects.
    values = F.from_json(_wrapped(v), "array<string>", STRICT_JSON)
    any_json = F.coalesce((F.size(values) == 2) & (F.get(values, 1) == '{"_end":true}'), F.lit(False))
    blank = v.rlike("^(?U)\\s*$")
    kind = (F.when(tweet, "tweet").when(delete, "delete").when(limit, "limit")
             .when(is_obj | any_json, "other_json").when(blank, "blank").otherwise("malformed"))
    tid = (F.when(tweet, o["id"])
            .when(delete, F.try_variant_get(o["delete"]["status"]["id"], "$", "bigint")))
    return F.struct(kind.alias("kind"), tid.alias("tweet_id"))


_US_PER_DAY = 86_400_000_000
_US_PER_HOUR = 3_600_000_000


def event_day(ts) -> Column:
    """UTC calendar day of an instant, whatever the session time zone."""
    us = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_from_unix_date(F.floor(us / _US_PER_DAY).cast("int"))


def event_hour(ts) -> Column:
    """Start of the UTC hour holding an instant, whatever the session time zone."""
    us = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_micros(F.floor(us / _US_PER_HOUR) * _US_PER_HOUR)
