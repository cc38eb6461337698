"""Column lists and schemas of the helpline tables."""

from pyspark.sql import types as T

# The eleven ticket fields of an extract, in workbook column order A..K
# (BlockName is column J).
TICKET_FIELDS = [
    "Season", "Sector", "Category", "Crop", "QueryType", "QueryText",
    "KccAns", "StateName", "DistrictName", "BlockName", "CreatedOn",
]

# Raw extract rows: the workbook file name plus the eleven fields.
RAW_COLUMNS = ["workbook"] + TICKET_FIELDS

RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), c != "workbook") for c in RAW_COLUMNS])

# Ticket text columns that staging cleans in place.
CLEANED_TEXT_COLUMNS = [
    "Sector", "Category", "QueryType", "QueryText", "StateName",
    "DistrictName", "BlockName",
]

STAGED_COLUMNS = [
    "workbook", "Sector", "Category", "QueryType", "QueryText", "StateName",
    "DistrictName", "BlockName", "kcc", "Crops", "createdTime",
    "convertedDate", "createdMonth", "createdDay", "createdHour", "kccEng",
]

_STAGED_TYPES = {"convertedDate": "date", "createdMonth": "int",
                 "createdDay": "int", "createdHour": "int"}
STAGED_SCHEMA = ", ".join(
    f"{c} {_STAGED_TYPES.get(c, 'string')}" for c in STAGED_COLUMNS)

MART_COLUMNS = [
    "Sector", "Category", "Crops", "QueryType", "QueryText", "StateName",
    "DistrictName", "blocks", "latitude", "longitude", "convertedDate", "day",
    "month", "MonthName", "quarter", "weekName", "weekDay", "year", "kccEng",
]

_MART_TYPES = {"latitude": "double", "longitude": "double",
               "convertedDate": "date", "day": "int", "month": "int",
               "quarter": "int", "weekDay": "int", "year": "int"}
MART_SCHEMA = ", ".join(
    f"{c} {_MART_TYPES.get(c, 'string')}" for c in MART_COLUMNS)

CALENDAR_COLUMNS = [
    "date", "day", "weekday", "month", "year", "quarter", "weekName",
    "MonthName",
]

# The envelope the helpline API returns: a Response text and a list of
# ticket records.  Extra record fields are ignored by the parser.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("Response", T.StringType()),
    T.StructField("data", T.ArrayType(T.StructType(
        [T.StructField(c, T.StringType()) for c in TICKET_FIELDS]))),
])

# Avro schema of the calendar file: record test.calender, only `date`
# nullable, tagged with the logical type datetime2.
CALENDAR_AVRO_SCHEMA = """{
  "type": "record", "name": "calender", "namespace": "test",
  "fields": [
    {"name": "date", "type": ["null", {"type": "string", "logicalType": "datetime2"}]},
    {"name": "day", "type": "int"},
    {"name": "weekday", "type": "int"},
    {"name": "month", "type": "int"},
    {"name": "year", "type": "int"},
    {"name": "quarter", "type": "int"},
    {"name": "weekName", "type": "string"},
    {"name": "MonthName", "type": "string"}
  ]
}"""
