"""Protocol-buffer BusData messages in two wire dialects.

Both dialects share field numbers; in the 'float' dialect the driving, engine,
power and black-box measurements are 32-bit floats, in the 'double' dialect
64-bit. Decoding with the wrong dialect silently gives wrong numbers, so the
dialect travels with every payload. Message classes are built at runtime from
descriptors declared here and decoded with the protobuf runtime inside Arrow
batches; Spark partitions the work and never shuffles for it.
"""

from __future__ import annotations

import functools

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.session import ship_package

# (name, number, type) of each message; "F" is a measurement whose width
# depends on the dialect. Types: s string, i int32, d double, m:<Msg> message,
# r repeated int32.
LOCATION_FIELDS = [("lat", 1, "d"), ("lon", 2, "d")]
BLACK_BOX_FIELDS = [("acceleration", 1, "F"), ("braking", 2, "F"), ("fuel_consumption", 3, "F"),
                    ("tire_pressure", 4, "F"), ("error_codes", 5, "r")]
BUS_DATA_FIELDS = [("bus_id", 1, "s"), ("bus_type", 2, "s"), ("location", 3, "m:Location"),
                   ("bus_capacity", 4, "i"), ("people_in_bus", 5, "i"), ("driving_time", 6, "F"),
                   ("driving_speed", 7, "F"), ("engine_temperature", 8, "F"), ("timestamp", 9, "d"),
                   ("black_box", 10, "m:BlackBox"), ("fuel_level", 11, "F"), ("battery_level", 12, "F")]
POWER_SOURCE = ("fuel_level", "battery_level")
DIALECTS = ("double", "float")

LOCATION_TYPE = T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())])
BLACK_BOX_TYPE = T.StructType([T.StructField(n, T.DoubleType()) for n in
                               ["acceleration", "braking", "fuel_consumption", "tire_pressure"]]
                              + [T.StructField("error_codes", T.ArrayType(T.IntegerType()))])
BUS_FIELDS_SCHEMA = [
    T.StructField("bus_id", T.StringType()), T.StructField("bus_type", T.StringType()),
    T.StructField("location", LOCATION_TYPE), T.StructField("bus_capacity", T.IntegerType()),
    T.StructField("people_in_bus", T.IntegerType()), T.StructField("driving_time", T.DoubleType()),
    T.StructField("driving_speed", T.DoubleType()), T.StructField("engine_temperature", T.DoubleType()),
    T.StructField("timestamp", T.DoubleType()), T.StructField("black_box", BLACK_BOX_TYPE),
    T.StructField("fuel_level", T.DoubleType()), T.StructField("battery_level", T.DoubleType()),
]


@functools.lru_cache(maxsize=None)
def message_class(dialect: str):
    """The BusData class of a dialect, built from the field tables above."""
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

    if dialect not in DIALECTS:
        raise ValueError(f"unknown dialect {dialect!r}")
    fdp = descriptor_pb2.FieldDescriptorProto
    measure = fdp.TYPE_DOUBLE if dialect == "double" else fdp.TYPE_FLOAT
    kinds = {"s": fdp.TYPE_STRING, "i": fdp.TYPE_INT32, "d": fdp.TYPE_DOUBLE, "F": measure, "r": fdp.TYPE_INT32}
    package = f"civicflow.bus.{dialect}"
    file = descriptor_pb2.FileDescriptorProto(name=f"{package}.proto", package=package, syntax="proto3")

    def add(name, fields):
        msg = file.message_type.add(name=name)
        for fname, number, kind in fields:
            f = msg.field.add(name=fname, number=number)
            if kind.startswith("m:"):
                f.type = fdp.TYPE_MESSAGE
                f.type_name = f".{package}.{kind[2:]}"
                f.label = fdp.LABEL_OPTIONAL
            else:
                f.type = kinds[kind]
                f.label = fdp.LABEL_REPEATED if kind == "r" else fdp.LABEL_OPTIONAL
        return msg

    add("Location", LOCATION_FIELDS)
    add("BlackBox", BLACK_BOX_FIELDS)
    bus = add("BusData", BUS_DATA_FIELDS)
    bus.oneof_decl.add(name="power_source")
    for f in bus.field:
        if f.name in POWER_SOURCE:
            f.oneof_index = 0
    pool = descriptor_pool.DescriptorPool()
    pool.Add(file)
    return message_factory.GetMessageClass(pool.FindMessageTypeByName(f"{package}.BusData"))


def _to_row(msg) -> dict:
    row = {"bus_id": msg.bus_id, "bus_type": msg.bus_type,
           "location": ({"lat": msg.location.lat, "lon": msg.location.lon}
                        if msg.HasField("location") else None),
           "bus_capacity": msg.bus_capacity, "people_in_bus": msg.people_in_bus,
           "driving_time": msg.driving_time, "driving_speed": msg.driving_speed,
           "engine_temperature": msg.engine_temperature, "timestamp": msg.timestamp,
           "black_box": None, "fuel_level": None, "battery_level": None}
    if msg.HasField("black_box"):
        bb = msg.black_box
        row["black_box"] = {"acceleration": bb.acceleration, "braking": bb.braking,
                            "fuel_consumption": bb.fuel_consumption, "tire_pressure": bb.tire_pressure,
                            "error_codes": list(bb.error_codes)}
    power = msg.WhichOneof("power_source")
    if power:
        row[power] = getattr(msg, power)
    return row


def decode_schema(keep: T.StructType) -> T.StructType:
    return T.StructType(list(keep.fields) + BUS_FIELDS_SCHEMA + [
        T.StructField("_error", T.StringType())])


def decode_payloads(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decode ``value`` by ``dialect``: ``keep`` columns + bus fields + ``_error``.

    ``_error`` is null for a well-formed message (an empty payload is one);
    for others it holds the reason and the bus fields are null.
    """
    from google.protobuf.message import DecodeError

    keep = keep if keep is not None else ["seq"]
    src = df.select(*dict.fromkeys([*keep, "dialect", "value"]))
    keep_schema = T.StructType([src.schema[c] for c in keep])
    out_schema = decode_schema(keep_schema)
    arrow_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in out_schema.fields])

    def run(batches):
        for batch in batches:
            cols = batch.to_pydict()
            rows = {f.name: [] for f in out_schema.fields}
            for i in range(batch.num_rows):
                for c in keep:
                    rows[c].append(cols[c][i])
                fields, error = None, None
                try:
                    msg = message_class(cols["dialect"][i])()
                    payload = cols["value"][i]
                    if payload is None:
                        raise DecodeError("null payload")
                    msg.ParseFromString(payload)
                    fields = _to_row(msg)
                except (DecodeError, ValueError, RuntimeError) as exc:
                    error = f"{type(exc).__name__}: {exc}"[:200]
                for f in BUS_FIELDS_SCHEMA:
                    rows[f.name].append(fields[f.name] if fields else None)
                rows["_error"].append(error)
            yield pa.RecordBatch.from_pydict(rows, schema=arrow_schema)

    ship_package(df.sparkSession)
    return src.mapInArrow(run, out_schema)


def _arrow_type(dt):
    if isinstance(dt, T.StringType):
        return pa.string()
    if isinstance(dt, T.IntegerType):
        return pa.int32()
    if isinstance(dt, T.LongType):
        return pa.int64()
    if isinstance(dt, T.DoubleType):
        return pa.float64()
    if isinstance(dt, T.BinaryType):
        return pa.binary()
    if isinstance(dt, T.TimestampType):
        return pa.timestamp("us", tz="UTC")
    if isinstance(dt, T.ArrayType):
        return pa.list_(_arrow_type(dt.elementType))
    if isinstance(dt, T.StructType):
        return pa.struct([pa.field(f.name, _arrow_type(f.dataType)) for f in dt.fields])
    raise TypeError(f"no Arrow type for {dt}")


def encode_events(df: DataFrame, dialect: str = "double") -> DataFrame:
    """Service events (``seq``, ``bus_id``, ``timestamp``) as keyed BusData messages.

    ``key`` is the bus id in UTF-8 and ``value`` a message with only fields 1
    (bus_id) and 9 (timestamp) set.
    """
    src = df.select("seq", "bus_id", "timestamp")
    schema = T.StructType([T.StructField("seq", T.LongType()), T.StructField("key", T.BinaryType()),
                           T.StructField("value", T.BinaryType())])

    def run(batches):
        cls = message_class(dialect)
        for batch in batches:
            cols = batch.to_pydict()
            values = []
            for bus_id, ts in zip(cols["bus_id"], cols["timestamp"]):
                values.append(cls(bus_id=bus_id, timestamp=ts).SerializeToString())
            yield pa.RecordBatch.from_pydict(
                {"seq": cols["seq"], "key": [b.encode("utf-8") for b in cols["bus_id"]], "value": values},
                schema=pa.schema([("seq", pa.int64()), ("key", pa.binary()), ("value", pa.binary())]))

    ship_package(df.sparkSession)
    return src.mapInArrow(run, schema)


BUS_COLUMNS = [f.name for f in BUS_FIELDS_SCHEMA]
PARTS = ("location", "black_box")


def _to_message(cls, row: dict):
    """A reading as BusData. Null fields stay unset; a part that is not null is always written."""
    power = "fuel_level" if row["bus_type"] == "conventional" else "battery_level"
    msg = cls(**{c: row[c] for c in BUS_COLUMNS if c == power or c not in (*PARTS, *POWER_SOURCE)})
    for part in PARTS:
        if row[part] is not None:
            target = getattr(msg, part)
            target.SetInParent()
            for name, value in row[part].items():
                if name == "error_codes":
                    target.error_codes.extend(code or 0 for code in value or [])
                elif value is not None:
                    setattr(target, name, value)
    return msg


def encode_readings(df: DataFrame, dialect: str = "double") -> DataFrame:
    """Bus readings (``seq`` and the bus fields) as BusData messages in ``value``."""
    def run(batches):
        cls = message_class(dialect)
        for batch in batches:
            values = [_to_message(cls, row).SerializeToString() for row in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("seq"), pa.array(values, pa.binary())], ["seq", "value"])

    ship_package(df.sparkSession)
    return df.select("seq", *BUS_COLUMNS).mapInArrow(run, "seq long, value binary")


def split_decoded(decoded: DataFrame, keep: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(readings, rejects) of a decoded table."""
    keep = keep if keep is not None else ["seq"]
    readings = decoded.filter(F.col("_error").isNull()).select(*keep, *BUS_COLUMNS)
    rejects = decoded.filter(F.col("_error").isNotNull()).select(*keep, F.col("_error").alias("reason"))
    return readings, rejects
