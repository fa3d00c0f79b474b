"""Measure how far requested words have drifted from the training data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexspark.operators.features import TERM_BYTES, NgramSpec, term_counts
from lexspark.operators.requests import cleaned
from lexspark.session import broadcast_if_small


def utc_day(at: str) -> F.Column:
    """The UTC calendar day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(at) / F.lit(86_400_000_000)).cast("int"))


def vocabulary_drift(requests: DataFrame, words: DataFrame, vocab: DataFrame, spec: NgramSpec = NgramSpec()) -> DataFrame:
    """Per UTC day on which requests were sent: ``day, n_requests, n_rejected,
    unseen_words, unseen_ngrams``.

    unseen_words is the share of the day's valid requests whose word is not in
    ``words``; unseen_ngrams the share of n-gram occurrences in those requests
    that ``vocab`` lacks. Both are null on a day without valid requests. Late
    rows count on the day they were sent, and redelivered ones once. Each
    distinct word is cut and looked up once and then weighted by its requests.
    """
    clean, error = cleaned("word")
    sent = requests.select("request_id", "received_at", "word").distinct()
    counts = (sent.select(utc_day("received_at").alias("day"), error.isNotNull().alias("rejected"), F.when(error.isNull(), clean).alias("word"))
              .groupBy("day", "rejected", "word").agg(F.count(F.lit(1)).alias("n")))
    valid = counts.filter("not rejected").select("word").distinct()
    known = broadcast_if_small(vocab.select("ngram", F.lit(0).alias("_new")), TERM_BYTES)
    grams = (term_counts(valid, ["word"], "word", spec).join(known, "ngram", "left")
             .groupBy("word").agg(F.sum("tf").alias("grams"), F.sum(F.when(F.col("_new").isNull(), F.col("tf")).otherwise(0)).alias("new_grams")))
    trained = words.select("word", F.lit(0).alias("_old")).distinct()
    looked_up = grams.join(trained, "word", "left").select("word", "grams", "new_grams", F.col("_old").isNull().cast("int").alias("new"))

    def share(part: str, whole: F.Column) -> F.Column:
        return F.try_divide(F.sum(F.col(part) * F.col("n")).cast("double"), whole)

    return (counts.join(looked_up, "word", "left").groupBy("day")
            .agg(F.sum("n").alias("n_requests"), F.sum(F.when(F.col("rejected"), F.col("n")).otherwise(0)).alias("n_rejected"),
                 share("new", F.sum(F.when(~F.col("rejected"), F.col("n")))).alias("unseen_words"),
                 share("new_grams", F.sum(F.col("grams") * F.col("n"))).alias("unseen_ngrams")))
