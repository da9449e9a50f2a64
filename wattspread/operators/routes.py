"""Routes through the network of interconnectors, hour by hour."""

from __future__ import annotations

from collections import defaultdict
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame

ROUTES = "hour timestamp, cheap_zone string, dear_zone string, direct_mw double, route_mw double, route array<string>"


def widest_routes(borders: dict[str, dict[str, float]], start: str) -> dict[str, tuple[float, list[str]]]:
    """Per zone that can be reached from ``start``: the most a single route carries, and the zones of that route.

    A route carries the least free capacity among its borders.  The widest
    open route is extended first, so a zone's first route is its best.
    """
    best: dict[str, tuple[float, list[str]]] = {}
    open_routes = [(float("-inf"), [start])]
    while open_routes:
        carried, route = heappop(open_routes)
        if route[-1] not in best:
            best[route[-1]] = (-carried, route)
            for zone, free in borders[route[-1]].items():
                if zone not in best:
                    heappush(open_routes, (max(carried, -free), [*route, zone]))
    return best


def _routes_of_hour(wanted: pa.Table, network: pa.Table) -> pa.Table:
    borders: dict[str, dict[str, float]] = defaultdict(dict)
    for border in network.to_pylist():
        borders[border["from_zone"]][border["to_zone"]] = border["free_mw"]
    sought = defaultdict(list)
    for trade in wanted.to_pylist():
        sought[trade["cheap_zone"]].append((trade["hour"], trade["dear_zone"]))
    rows = []
    for cheap, trades in sought.items():
        best = widest_routes(borders, cheap)
        for hour, dear in trades:
            carried, route = best.get(dear, (0.0, None))
            rows.append((hour, cheap, dear, borders[cheap].get(dear, 0.0), carried, route))
    types = (wanted.schema.field("hour").type, pa.string(), pa.string(), pa.float64(), pa.float64(), pa.list_(pa.string()))
    names = ("hour", "cheap_zone", "dear_zone", "direct_mw", "route_mw", "route")
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def best_routes(wanted: DataFrame, borders: DataFrame) -> DataFrame:
    """Per (hour, cheap_zone, dear_zone) of ``wanted``: direct_mw, and route_mw and route of the widest route.

    ``borders`` has one row per hour, from_zone and to_zone with its free_mw
    above 0.  Hours are spread over all tasks, and a Python worker holds the
    network of one hour at a time.  Without a route route_mw is 0 and route NULL.
    """
    sought = wanted.select("hour", "cheap_zone", "dear_zone").distinct()
    # Only hours with something to trade go to Python.
    network = borders.select("hour", "from_zone", "to_zone", "free_mw").join(sought.select("hour").distinct(), "hour", "left_semi")
    return sought.groupBy("hour").cogroup(network.groupBy("hour")).applyInArrow(_routes_of_hour, ROUTES)
