"""Fixed-width weather decoding and the yearly jobs on hand-built lines."""

from __future__ import annotations

from strata.plans import weather
from strata.sources.weather import decode_weather


def line(station="029710", wban="99999", stamp="192101161800", temp="+0012", quality="1", extra=""):
    """One made-up fixed-width observation, 93+ characters long."""
    head = "0085" + station + wban + stamp
    body = head.ljust(87, "X") + temp + quality
    return body.ljust(105, "9") + extra


def lines_df(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def test_decode_flags_and_rejects(spark):
    lines = [line(), line(temp="+9999", quality="9"), line(temp=" 0012"), line(temp="00012"),
             line(quality="7"), line()[:92], line(stamp="192102301200"), line(stamp="19x101161800")]
    readings, rejects = decode_weather(lines_df(spark, lines))
    rows = readings.collect()
    assert [r.line for r in rejects.collect()] == [line()[:92]]
    assert len(rows) == 7
    first = rows[0]
    assert (first.station_id, first.year, first.temperature, first.quality) == ("029710-99999", 1921, 12, "1")
    assert first.valid and not first.malformed and not first.missing
    assert rows[1].missing and not rows[1].valid
    assert rows[2].malformed and rows[2].temperature is None
    assert rows[3].malformed
    assert not rows[4].valid and not rows[4].malformed and not rows[4].missing
    assert rows[5].observed_at is None and rows[5].year == 1921  # 30 February is no real date
    assert rows[6].year is None


def test_truncated_mean_rounds_toward_zero(spark):
    lines = [line(stamp="195001011200", temp="-0004"), line(stamp="195001011300", temp="-0003"),
             line(stamp="195101011200", temp="+0004"), line(stamp="195101011300", temp="+0003")]
    readings = decode_weather(lines_df(spark, lines))[0]
    got = {r.year: r.mean_temperature for r in weather.yearly_means_truncated(readings).collect()}
    assert got == {1950: -3, 1951: 3}
    means = {r.year: r.mean_temperature for r in weather.yearly_means(readings).collect()}
    assert means == {1950: -3.5, 1951: 3.5}


def test_plain_mean_keeps_missing_marker(spark):
    lines = [line(stamp="195001011200", temp="+9999", quality="9"), line(stamp="195001011300", temp="+0001")]
    readings = decode_weather(lines_df(spark, lines))[0]
    assert weather.yearly_means(readings).collect()[0].mean_temperature == 5000.0


def test_era_boundary_is_strict(spark):
    lines = [line(stamp=f"{y}01011200") for y in (1929, 1930, 1931)]
    means = weather.with_era(weather.yearly_means(decode_weather(lines_df(spark, lines))[0]))
    assert {r.year: r.era for r in means.collect()} == {
        1929: "before_1930", 1930: "from_1930", 1931: "from_1930"}


def test_yearly_max_ties_to_smallest_station(spark):
    lines = [line(station="000002", temp="+0100"), line(station="000001", temp="+0100"),
             line(station="000003", temp="+0050"), line(station="000000", temp="+9999", quality="9")]
    rows = weather.yearly_maxima(decode_weather(lines_df(spark, lines))[0]).collect()
    assert [(r.year, r.max_temperature, r.station_id) for r in rows] == [(1921, 100, "000001-99999")]


def test_listing_job_writes_one_named_sorted_file(spark, tmp_path):
    lines = [line(station="000002", temp="+0001"), line(station="000001", temp="+0002"),
             line(station="000001", temp=" 0003"), line(station="000001", temp="+0009")]
    source = tmp_path / "w.txt"
    source.write_text("\n".join(lines) + "\n")
    weather.run_station_temperature_listing(spark, str(source), str(tmp_path / "out"), "listing")
    written = (tmp_path / "out" / "listing").read_text().splitlines()
    assert written == ["000001-99999\t9\t1921", "000001-99999\t2\t1921", "000001-99999\t\t1921",
                       "000002-99999\t1\t1921"]


def test_distinct_valid_readings_avro_round_trip(spark, tmp_path):
    lines = [line(temp="+0001"), line(temp="+0001"), line(temp="+0002"), line(temp="+9999", quality="9")]
    rows = weather.write_distinct_valid_readings(spark, decode_weather(lines_df(spark, lines))[0],
                                                 str(tmp_path / "avro")).collect()
    assert sorted((r.station_id, r.temperature, r.year) for r in rows) == [
        ("029710-99999", 1, 1921), ("029710-99999", 2, 1921)]


def test_era_job_routes_years(spark, tmp_path):
    lines = [line(stamp=f"{y}01011200") for y in (1928, 1929, 1930, 1931)]
    source = tmp_path / "w.txt"
    source.write_text("\n".join(lines) + "\n")
    weather.run_yearly_mean_by_era(spark, str(source), str(tmp_path / "era"))
    early = [ln for p in (tmp_path / "era" / "era=before_1930").glob("part-*") for ln in p.read_text().splitlines()]
    late = [ln for p in (tmp_path / "era" / "era=from_1930").glob("part-*") for ln in p.read_text().splitlines()]
    assert [ln.split("\t")[0] for ln in early] == ["1929", "1928"]
    assert [ln.split("\t")[0] for ln in late] == ["1931", "1930"]


def test_mean_modes_and_partial_merge(spark):
    from strata.operators.relational import merge_partial_means
    lines = [line(stamp="195001011200", temp="+0001"), line(stamp="195001011300", temp="+0002"),
             line(stamp="195001011400", temp="+0002")]
    readings = decode_weather(lines_df(spark, lines))[0]
    assert abs(weather.yearly_means(readings, "float").collect()[0].mean_temperature - 5 / 3) < 1e-6
    assert weather.yearly_means(readings, "truncate").collect()[0].mean_temperature == 1
    partials = spark.createDataFrame([(1950, 1, 1), (1950, 4, 2)], "year int, sum long, count long")
    assert merge_partial_means(partials, ["year"]).collect()[0].mean == 5 / 3
