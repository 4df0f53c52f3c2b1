"""MQTT topic filter matching with wildcard support."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import get, size, split

from millrace.functions.numbers import ColumnOrName

ONE_LEVEL, ALL_LEVELS = "+", "#"


def split_topic_levels(topic: ColumnOrName) -> Column:
    """Split a topic on slashes, preserving empty levels, including a leading one."""
    return split(topic, "/")


def matches_topic_filter(levels: Column, topic_filter: str) -> Column:
    """Check whether a topic's levels match an MQTT topic filter.

    ``+`` matches exactly one level and a trailing ``#`` matches zero or more. All other levels must match exactly.
    Broker system topics, which start with ``$``, never match a leading wildcard.
    """
    filter_levels = topic_filter.split("/")
    is_multi_level = filter_levels[-1] == ALL_LEVELS
    prefix = filter_levels[:-1] if is_multi_level else filter_levels
    if not topic_filter or any(
        ALL_LEVELS in level or (ONE_LEVEL in level and level != ONE_LEVEL)
        for level in prefix
    ):
        raise ValueError(
            f"{topic_filter!r} is no topic filter: a wildcard is a whole level, and # must be the last"
        )
    conditions = [
        size(levels) >= len(prefix) if is_multi_level else size(levels) == len(prefix)
    ]
    conditions += [
        get(levels, index) == level
        for index, level in enumerate(prefix)
        if level != ONE_LEVEL
    ]
    if filter_levels[0] in (ONE_LEVEL, ALL_LEVELS):
        conditions.append(~get(levels, 0).startswith("$"))
    return reduce(operator.and_, conditions)
