"""Reading and judging one stored answer of the live observation service.

An answer is judged only on its first reading, as the refresh takes the first
reading of the list:

* ``request_failed``: the transport failed (``error`` set), no status came
  back, or the status is 400 or more;
* ``unparsable``: the body is not a JSON array, the first element has no AQI,
  or it has a valid AQI but no ParameterName or no Category object with a Name;
* ``no_data``: an empty array, or a first AQI of -1;
* ``accepted``: anything else; it becomes one observation row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import READING

ACCEPTED = "accepted"
NO_DATA = "no_data"
REQUEST_FAILED = "request_failed"
UNPARSABLE = "unparsable"
SUPERSEDED = "superseded"
OUTCOMES = (SUPERSEDED, ACCEPTED, NO_DATA, REQUEST_FAILED, UNPARSABLE)

# The AQI value the service uses for "no reading".
NO_READING = -1

_ELEMENTS = T.ArrayType(T.StringType())


def request_failed(status: Column, error: Column) -> Column:
    return error.isNotNull() | status.isNull() | (status >= 400)


def array_length(body: Column) -> Column:
    """Length of the body's JSON array; null when the body is not a JSON array.

    Spark's own function also takes quotes of the wrong kind and ignores what
    follows the array.  The strict parser refuses the first; the second shows
    when the body is put in brackets, as it then isn't one element.
    """
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    return F.when(alone & F.try_parse_json(body).isNotNull(), F.json_array_length(body))


def first_reading(body: Column) -> Column:
    """The first element of the array decoded as a reading struct (null if absent).

    Only the first element is decoded, so a malformed later element cannot
    hide a good first one.
    """
    return F.from_json(F.get_json_object(body, "$[0]"), READING)


def max_valid_aqi(body: Column) -> Column:
    """Greatest AQI over all elements, ignoring the -1 "no reading" value and elements without one."""
    aqis = F.transform(F.from_json(body, _ELEMENTS), lambda r: F.get_json_object(r, "$.AQI").try_cast("int"))
    return F.array_max(F.filter(aqis, lambda a: a != F.lit(NO_READING)))


def outcome(status: Column, body: Column, error: Column) -> Column:
    """The outcome of one answer: accepted, no_data, request_failed or unparsable."""
    n = array_length(body)
    first = first_reading(body)
    aqi = first["AQI"]
    return (
        F.when(request_failed(status, error), F.lit(REQUEST_FAILED))
        .when(n.isNull(), F.lit(UNPARSABLE))
        .when(n == 0, F.lit(NO_DATA))
        .when(aqi.isNull(), F.lit(UNPARSABLE))
        .when(aqi == NO_READING, F.lit(NO_DATA))
        .when(first["ParameterName"].isNull() | first["Category"]["Name"].isNull(), F.lit(UNPARSABLE))
        .otherwise(F.lit(ACCEPTED))
    )
