"""Stream files packed, purged and shared, count runs rewritten, and languages guessed, on small made-up rows."""

import glob
import gzip
import json

from pyspark.sql import functions as F

from wordmill.operators.running import running_sums
from wordmill.plans.languages import guess_languages, train_language_guesser, tweet_languages
from wordmill.plans.tweet_archive import read_index, read_tweet, write_archive
from wordmill.plans.tweet_purge import purge_deleted_tweets
from wordmill.plans.tweet_sharing import write_shareable_tweets


def _tweet(tweet_id, **more):
    return json.dumps({"id": tweet_id, "user": {"id": 7}, **more}, ensure_ascii=False)


def test_running_sums_over_ranges(spark):
    df = spark.range(1000).select((F.col("id") * 37 % 1000).alias("k"))
    got = running_sums(df, ["k"], {"n": F.lit(1), "total": F.col("k")}).collect()
    assert sorted(tuple(r) for r in got) == [(k, k, k * (k - 1) // 2) for k in range(1000)]
    assert running_sums(df.limit(0), ["k"], {"n": F.lit(1)}).count() == 0


def test_archived_lines_are_found_by_their_place(spark, scratch):
    values = [_tweet(5, text="é🙂"), "", "x" * 300, "{broken", _tweet(5, text="é🙂"), _tweet(6), " ", "tail"]
    lines = spark.createDataFrame(list(enumerate(values)), "line_id long, value string")
    write_archive(lines, scratch, file_bytes=100)
    files = {}
    for f in glob.glob(f"{scratch}/files/file_no=*/part-*"):
        with open(f, "rb") as stream:
            assert files.setdefault(int(f.split("file_no=")[1].split("/")[0]), stream.read())
    assert b"".join(files[n] for n in sorted(files)) == "".join(v + "\n" for v in values).encode()
    for row in read_index(spark, scratch).collect():
        assert files[row.file_no][row.start_byte:row.start_byte + row.n_bytes].decode() == values[row.line_id]
    assert read_tweet(spark, scratch, 5) == [values[0], values[4]]
    assert read_tweet(spark, scratch, 99) == []


def test_purged_tree_keeps_all_other_lines(spark, scratch):
    notice = json.dumps({"delete": {"status": {"id": 1}}})
    files = {
        "/in/a b=1/x.json": [_tweet(1), _tweet(2), "", notice, _tweet(3, retweeted_status={"id": 1})],
        "/in/_temporary/y.json.gz": ["{broken", _tweet(1), "Grüße"],
        "/in/gone.json": [_tweet(1)],
        "/in/gone.json.gz": [_tweet(4, retweeted_status={"id": 1}), _tweet(1, retweeted_status={"id": 1})],
    }
    rows = [(f, i, v) for f, values in files.items() for i, v in enumerate(values)]
    lines = spark.createDataFrame([(n, *r) for n, r in enumerate(rows)], "line_id long, file_path string, line_offset long, value string")
    got = {r.file_path: tuple(r)[1:] for r in purge_deleted_tweets(lines, f"{scratch}/out").collect()}
    assert {f: r[:3] for f, r in got.items()} == {
        "/in/a b=1/x.json": (3, 1, 1), "/in/_temporary/y.json.gz": (2, 1, 0), "/in/gone.json": (0, 1, 0), "/in/gone.json.gz": (0, 1, 1)}
    kept = {"/in/a b=1/x.json": [_tweet(2), "", notice], "/in/_temporary/y.json.gz": ["{broken", "Grüße"], "/in/gone.json": [], "/in/gone.json.gz": []}
    for name, values in kept.items():
        with (gzip.open if name.endswith(".gz") else open)(f"{scratch}/out{name}", "rb") as stream:
            text = stream.read()
        assert text.decode() == "".join(v + "\n" for v in values)
        assert len(text) == got[name][3]
    assert not glob.glob(f"{scratch}/_writing*")


def test_shared_tweets_hold_no_id_or_name(spark, scratch):
    values = [_tweet(900, text="@Ann_1: hi @ bob@x.org $1", in_reply_to_status_id=300), _tweet(300, text=5), _tweet(500, in_reply_to_status_id=1),
              json.dumps({"id": 100, "user": {"id": 9}, "text": "@@é", "in_reply_to_status_id": 100})]
    lines = spark.createDataFrame(list(enumerate(values)), "line_id long, value string")
    write_shareable_tweets(lines, f"{scratch}/shared", f"{scratch}/keys")
    shared = spark.read.parquet(f"{scratch}/shared")
    assert shared.columns == ["tweet_no", "account_no", "reply_to_no", "text"]
    assert sorted(map(tuple, shared.collect())) == [(1, 1, 1, "@@é"), (2, 2, None, None), (3, 2, None, None), (4, 2, 2, "@user: hi @ bob@user.org $1")]
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/keys/tweets").collect())) == [(1, 100), (2, 300), (3, 500), (4, 900)]
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/keys/accounts").collect())) == [(1, 9), (2, 7)]


def test_languages_of_tweets_not_learnt_from(spark, data_root):
    found = tweet_languages(spark.read.parquet(f"{data_root}/sf0.01/tweet_lines.parquet")).where("lang <> 'und'").persist()
    held_out = F.pmod(F.xxhash64(F.coalesce(F.col("text"), F.lit(""))), F.lit(5)) == 0
    model = train_language_guesser(found.where(~held_out))
    assert guess_languages(model, found.where(held_out)).agg(F.avg((F.col("guess") == F.col("lang")).cast("int"))).first()[0] >= 0.85
    odd = spark.createDataFrame([(None,), ("",), ("@x #y 123",)], "text string")
    assert {r.guess for r in guess_languages(model, odd).collect()} == {"en"}
