"""Command-line entry for the standalone jobs: ``python -m strata.jobs JOB INPUT OUTPUT``.

INPUT is a text file or folder, a Parquet table file, or (for the catalogue,
payroll and report jobs) a folder holding the input tables; OUTPUT is the
location the job writes; an existing OUTPUT is an error unless ``--replace``
asks for it to be replaced. Streaming jobs keep running
with 10-second micro-batches until stopped; their checkpoint lives under
OUTPUT, so starting them again resumes where they stopped.
"""

from __future__ import annotations

import argparse

from strata.operators.sinks import KEEP, REPLACE
from strata.plans import audience, browsing, candles, members, postings, similarity, text, weather, weblogs
from strata.session import build_session
from strata.streaming import counts, postings as posting_stream, spool, trades as trade_stream

BATCH_JOBS = {
    "word_count": text.run_word_count,
    "word_count_tokenized": lambda s, i, o, mode: text.run_word_count(s, i, o, "delimiters", mode),
    "word_count_single_space": text.run_word_count_single_space,
    "frequent_words": text.run_frequent_words,
    "frequent_word_chars": text.run_frequent_word_chars,
    "word_count_avro": text.run_word_count_avro,
    "word_count_two_shards": text.run_word_count_two_shards,
    "weather_decode": weather.run_weather_decode,
    "yearly_mean_temperature": weather.run_yearly_mean,
    "yearly_mean_descending": lambda s, i, o, mode: weather.run_yearly_mean(s, i, o, True, mode),
    "yearly_mean_by_era": weather.run_yearly_mean_by_era,
    "station_temperature_listing": weather.run_station_temperature_listing,
    "distinct_valid_readings": weather.run_distinct_valid_readings,
    "yearly_max_temperature": weather.run_yearly_max_temperature,
    "top_sites_in_age_band": audience.run_top_sites_in_age_band,
    "genre_counts": audience.run_genre_counts,
    "export_top_rated": audience.run_export_top_rated,
    "access_log_parse": weblogs.run_access_log_parse,
    "status_count_in_period": weblogs.run_status_count_in_period,
    "frequent_clients": weblogs.run_frequent_clients,
    "prose_search_index": text.run_prose_search_index,
    "visit_sessions": browsing.run_visit_sessions,
    "sites_visited_together": browsing.run_sites_visited_together,
    "similar_movies": similarity.run_similar_movies,
    "price_candles": candles.run_price_candles,
    "posting_catalogue": postings.run_posting_catalogue,
    "member_load": members.run_member_load,
}
# Streams append to their own batch folders and resume from their checkpoint.
STREAM_JOBS = {
    "posting_stream_append": posting_stream.run_posting_stream_append,
    "trade_stream_upsert": trade_stream.run_trade_stream_upsert,
    "trade_revisions": trade_stream.run_trade_revisions,
    "spool_ingest": spool.run_spool_ingest,
    "stream_word_count": counts.run_stream_word_count,
    "stream_yearly_mean": counts.run_stream_yearly_mean,
    "stream_status_counts": counts.run_stream_status_counts,
}


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run one job."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted([*BATCH_JOBS, *STREAM_JOBS]))
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--master", default=None, help="only for local runs, e.g. local[8]")
    parser.add_argument("--replace", action="store_true", help="replace an existing batch output")
    args = parser.parse_args(argv)
    spark = build_session(f"strata-{args.job}", args.master)
    if args.job in STREAM_JOBS:
        STREAM_JOBS[args.job](spark, args.input, args.output)
    else:
        BATCH_JOBS[args.job](spark, args.input, args.output, mode=REPLACE if args.replace else KEEP)


if __name__ == "__main__":
    main()
