"""One value per hour from stations that report at any minute, twice, late or in conflict.

Reports are first reduced to one value per station, hour and measure. A zone's hour then takes
each measure from the nearest station that has it, so a gap of one station is filled by the next.

All reports of an hour meet in one task. There they are paired with the zones or stations in
reach, so the pairs, which grow faster than the reports, are never moved or stored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions import hour_start, ntz_literal
from gridcast.operators.weather import nearby_sites
from gridcast.schemas import WEATHER_MEASURES

PAIRS_AT_ONCE = 2_000_000  # that a task holds, or those of one hour


def _usable(measure: str) -> Column:
    value = F.col(measure).cast("double")
    return F.when(~F.isnan(value), value)


def station_hours(obs: DataFrame, measures=WEATHER_MEASURES) -> DataFrame:
    """``site_id``, ``hour`` and the value of each measure in that hour, null where there is none.

    Of several values, the earliest observation's counts, then the one loaded last, then the
    largest; null and NaN are no values. Repeated reports change nothing. Rows are dealt by hour,
    as reported: that takes less room than what a reduction keeps for each measure.
    """
    loaded_last = ntz_literal("1970-01-01 00:00:00") - F.col("loaded_at")  # smallest for the latest time
    values = []
    for m in measures:
        v = _usable(m)
        first = F.min(F.when(v.isNotNull(), F.struct(F.col("obs_time"), loaded_last.alias("loaded"), (-v).alias("v"))))
        values.append((-first["v"]).alias(m))
    dealt = obs.select("site_id", "obs_time", "loaded_at", *measures, hour_start("obs_time").alias("hour")).repartition("hour")
    return dealt.groupBy("hour", "site_id").agg(*values).select("site_id", "hour", *measures)


class Reach:
    """The places (zones or stations) that each station's reports count for, by ``rank`` of the station.

    ``pairs`` has ``place``, ``site_id`` and ``rank``. It is sent to every task, 8 bytes a pair.
    """

    def __init__(self, pairs: DataFrame) -> None:
        rows = pairs.select("place", "site_id", "rank").toArrow()
        place, site = (rows.column(c).combine_chunks().dictionary_encode("encode") for c in ("place", "site_id"))
        order = np.argsort(site.indices.to_numpy(), kind="stable")
        self.places, self.sites = place.dictionary, site.dictionary
        self.place = place.indices.to_numpy()[order].astype(np.int32)
        self.rank = rows.column("rank").to_numpy()[order].astype(np.int32)
        self.count = np.append(np.bincount(site.indices.to_numpy(), minlength=len(self.sites)), 0)  # the last one is for all other stations
        self.first = np.cumsum(self.count) - self.count

    def pairs(self, rows: pa.Table, wanted: str | None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For runs of whole hours: the report and the rank of each pair, its place, and its place and hour as one number.

        With ``wanted``, only places that this column has in the same hour count.
        """
        site = pc.fill_null(pc.index_in(rows.column("site_id"), value_set=self.sites, skip_nulls=True), len(self.sites)).to_numpy()
        hour = np.cumsum(_new_hours(rows)) - 1
        ends = np.flatnonzero(np.append(np.diff(hour) != 0, True)) + 1
        done = (np.cumsum(self.count[site])[ends - 1] + hour[ends - 1] * len(self.places)) // PAIRS_AT_ONCE
        cuts = ends[np.flatnonzero(np.diff(done, append=-1))]
        asked = None if wanted is None else pc.fill_null(pc.index_in(rows.column(wanted), value_set=self.places, skip_nulls=True), -1).to_numpy()
        for low, high in zip([0, *cuts[:-1]], cuts):
            size = self.count[site[low:high]]
            report = np.repeat(np.arange(low, high), size)
            pair = np.arange(len(report)) + np.repeat(self.first[site[low:high]] - (np.cumsum(size) - size), size)
            place = self.place[pair]
            cell = (hour[report] - hour[low]) * len(self.places) + place
            if asked is not None:
                marked = np.zeros((hour[high - 1] - hour[low] + 1) * len(self.places), bool)
                known = np.flatnonzero(asked[low:high] >= 0) + low
                marked[(hour[known] - hour[low]) * len(self.places) + asked[known]] = True
                keep = np.flatnonzero(marked[cell])
                report, pair, place, cell = report[keep], pair[keep], place[keep], cell[keep]
            yield report, self.rank[pair], place, cell


def _new_hours(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Whether each row's hour differs from that of the row before."""
    hour = pc.fill_null(rows.column("hour").cast(pa.int64()), -(1 << 62)).to_numpy()
    return np.append(True, hour[1:] != hour[:-1])


def _whole_hours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches sorted by ``hour``, cut anew so that no hour is parted."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = int(np.flatnonzero(_new_hours(batch))[-1])
        if held and last == 0 and held[-1].column("hour")[-1] == batch.column("hour")[0]:
            held.append(batch)
            continue
        if held or last:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
        held = [batch.slice(last)]
    if held:
        yield pa.Table.from_batches(held)


def _values(rows: pa.Table, measure: str) -> np.ndarray:
    """A measure's values, NaN where there is none."""
    return pc.fill_null(rows.column(measure), float("nan")).to_numpy()


def stations_by_distance(zones: DataFrame, sites: DataFrame, max_km: float) -> DataFrame:
    """The stations in reach of each zone: ``zone``, ``site_id`` and ``rank``, 1 being the nearest.

    Equally near stations are ranked by ``site_id``.
    """
    pairs = nearby_sites(zones.select("zone", "lat", "lon"), sites, max_km)
    nearest = Window.partitionBy("zone").orderBy("distance_km", "site_id")
    return pairs.select("zone", "site_id", F.row_number().over(nearest).alias("rank"))


def hourly_zone_weather(obs: DataFrame, zones: DataFrame, sites: DataFrame, max_km: float = 50.0, wanted: DataFrame | None = None) -> DataFrame:
    """One row per zone and hour that has any value: ``timestamp``, ``zone`` and the measures.

    Each measure comes from the nearest station within ``max_km`` that has it in that hour, so
    one row may draw on several stations. ``zones`` has usable coordinates (``zone``, ``lat``,
    ``lon``). With ``wanted`` (``zone``, ``hour``), other zones and hours are left out.
    """
    reach = Reach(stations_by_distance(zones, sites, max_km).withColumnRenamed("zone", "place"))
    hours, asked = station_hours(obs), None if wanted is None else "zone"
    if wanted is not None:
        hours = hours.unionByName(wanted.select("zone", "hour").distinct(), allowMissingColumns=True).repartition("hour")
    schema = f"timestamp timestamp_ntz, zone {zones.schema['zone'].dataType.simpleString()}, {', '.join(f'{m} double' for m in WEATHER_MEASURES)}"

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_hours(batches):
            values = [_values(rows, m) for m in WEATHER_MEASURES]
            for report, rank, place, cell in reach.pairs(rows, asked):
                order = np.argsort(cell << 32 | rank)
                report, place, cell = report[order], place[order], cell[order]
                new = np.append(True, cell[1:] != cell[:-1])[: len(cell)]
                of, found = np.cumsum(new) - 1, np.full((len(values), int(new.sum())), np.nan)
                for out, value in zip(found, values):
                    value = value[report]
                    has = np.flatnonzero(~np.isnan(value))[::-1]  # the nearest is written last and stays
                    out[of[has]] = value[has]
                some = np.flatnonzero(~np.isnan(found).all(axis=0))
                first = np.flatnonzero(new)[some]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("hour").take(pa.array(report[first])).combine_chunks(), reach.places.take(pa.array(place[first])), *(pa.array(v[some], from_pandas=True) for v in found)],
                    names=["timestamp", "zone", *WEATHER_MEASURES])

    return hours.sortWithinPartitions("hour").mapInArrow(nearest, schema)


def with_weather(load: DataFrame, weather: DataFrame) -> DataFrame:
    """Every row of ``load`` with its zone's weather of the hour it falls in, null where there is none.

    ``weather`` has one row per zone and hour, so no reading is repeated. Zones match exactly.
    """
    hourly = weather.withColumnRenamed("timestamp", "_hour")
    return load.withColumn("_hour", hour_start("timestamp")).join(hourly, ["zone", "_hour"], "left").drop("_hour")


def temperature_response(load: DataFrame, mild: float = 18.0) -> DataFrame:
    """Megawatts per degree of cold and of heat for each zone and hour of the day.

    Least squares over the rows of ``load`` with a ``temp``: ``base_mw`` plus ``heating_mw`` for
    each degree below ``mild`` and ``cooling_mw`` for each above. All three are null unless there
    are three different temperatures, one on each side. ``readings`` counts the rows. The fit
    needs only means and covariances. Readings are dealt out before these are summed: a zone
    has few at one hour in any task, and the sums take many times the room of a reading.
    """
    dealt = load.where(F.col("temp").isNotNull()).select("zone", F.hour("timestamp").alias("hour"), "temp", F.col("load_mw").alias("y")).repartition("zone", "hour")
    rows = dealt.select(
        "*",
        F.greatest(F.lit(mild) - F.col("temp"), F.lit(0.0)).alias("cold"), F.greatest(F.col("temp") - mild, F.lit(0.0)).alias("heat"))
    pairs = {"cc": ("cold", "cold"), "hh": ("heat", "heat"), "ch": ("cold", "heat"), "cy": ("cold", "y"), "hy": ("heat", "y")}
    sums = rows.groupBy("zone", "hour").agg(
        F.count(F.lit(1)).alias("readings"), F.count_distinct("temp").alias("temps"), *[F.avg(c).alias(c) for c in ("cold", "heat", "y")],
        F.min("temp").alias("low"), F.max("temp").alias("high"), *[F.covar_pop(a, b).alias(name) for name, (a, b) in pairs.items()])
    c = {name: F.col(name) for name in pairs}
    unique = (F.col("temps") >= 3) & (F.col("low") < mild) & (F.col("high") > mild)
    whole = F.when(unique, c["cc"] * c["hh"] - c["ch"] * c["ch"])
    heating = F.try_divide(c["cy"] * c["hh"] - c["hy"] * c["ch"], whole)
    cooling = F.try_divide(c["hy"] * c["cc"] - c["cy"] * c["ch"], whole)
    fitted = sums.withColumns({"heating_mw": heating, "cooling_mw": cooling})
    base = F.col("y") - F.col("heating_mw") * F.col("cold") - F.col("cooling_mw") * F.col("heat")
    return fitted.select("zone", "hour", "readings", base.alias("base_mw"), "heating_mw", "cooling_mw")


def station_agreement(hours: DataFrame, sites: DataFrame, max_km: float = 50.0) -> DataFrame:
    """How far each station's hourly values lie from the median of its neighbours', by year and measure.

    ``hours`` is a table as ``station_hours`` gives it. Neighbours are the other stations
    within ``max_km``. Result: ``site_id``, ``year``, ``measure``, the compared ``hours``,
    ``mean_diff`` and ``mean_abs_diff``.
    """
    measures = [c for c in hours.columns if c not in ("site_id", "hour")]
    stations = sites.select(F.col("site_id").alias("station"), "lat", "lon")
    pairs = nearby_sites(stations, sites, max_km, key="station").where("station <> site_id")
    reach = Reach(pairs.select(F.col("station").alias("place"), "site_id", F.lit(0).alias("rank")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_hours(batches):
            own = pc.fill_null(pc.index_in(rows.column("site_id"), value_set=reach.places, skip_nulls=True), -1).to_numpy()
            hour = np.cumsum(_new_hours(rows)) - 1
            values = [_values(rows, m) for m in measures]
            for report, _, place, cell in reach.pairs(rows, "site_id"):
                if not len(report):
                    continue
                # The report of each place itself, by its hour and place.
                key = hour * len(reach.places) + own
                mine = np.flatnonzero(own >= 0)
                mine = mine[np.argsort(key[mine])]
                at = hour[report] * len(reach.places) + place
                for measure, value in zip(measures, values):
                    near = value[report]
                    has = np.flatnonzero(~np.isnan(near))
                    has = has[np.lexsort((near[has], at[has]))]
                    first = np.flatnonzero(np.append(True, np.diff(at[has]) != 0)[: len(has)])
                    n = np.diff(first, append=len(has))
                    median = (near[has[first + (n - 1) // 2]] + near[has[first + n // 2]]) / 2
                    row = mine[np.searchsorted(key[mine], at[has[first]])]
                    both = np.flatnonzero(~np.isnan(value[row]))
                    row = row[both]
                    yield pa.RecordBatch.from_arrays(
                        [rows.column(c).take(pa.array(row)).combine_chunks() for c in ("site_id", "hour")] + [pa.array([measure] * len(row), pa.string()), pa.array(value[row] - median[both])],
                        names=["site_id", "hour", "measure", "diff"])

    kind = hours.schema["site_id"].dataType.simpleString()
    diffs = hours.sortWithinPartitions("hour").mapInArrow(compare, f"site_id {kind}, hour timestamp_ntz, measure string, diff double")
    return diffs.groupBy("site_id", F.year("hour").alias("year"), "measure").agg(
        F.count(F.lit(1)).alias("hours"), F.avg("diff").alias("mean_diff"), F.avg(F.abs("diff")).alias("mean_abs_diff"))
