"""Declared schema and column roles of the reading panels.

A panel row is one daily reading of a production unit.  Both panels
(training and scoring) share the 30 columns below; they are always read with
this schema, never with inferred types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Column names and types of a reading panel, in file order.
PANEL_FIELDS: list[tuple[str, T.DataType]] = [
    ("line_no", T.LongType()),
    ("unit_id", T.LongType()),
    ("reading_date", T.DateType()),
    ("var0", T.IntegerType()),
    ("var1", T.DoubleType()),
    ("var2", T.DoubleType()),
    ("var3", T.DoubleType()),
    ("var4", T.DoubleType()),
    ("var5", T.DoubleType()),
    ("var6", T.DoubleType()),
    ("var7", T.DoubleType()),
    ("var8", T.DoubleType()),
    ("var9", T.DoubleType()),
    ("var10", T.IntegerType()),
    ("var11", T.IntegerType()),
    ("var12", T.IntegerType()),
    ("var13", T.IntegerType()),
    ("var14", T.IntegerType()),
    ("var15", T.DoubleType()),
    ("var16", T.IntegerType()),
    ("var17", T.IntegerType()),
    ("var18", T.IntegerType()),
    ("var19", T.IntegerType()),
    ("var20", T.IntegerType()),
    ("var21", T.IntegerType()),
    ("var22", T.DoubleType()),
    ("var23", T.DoubleType()),
    ("var25", T.IntegerType()),
    ("var27", T.IntegerType()),
    ("target", T.DoubleType()),
]

PANEL_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in PANEL_FIELDS])
PANEL_COLUMNS = [n for n, _ in PANEL_FIELDS]
DOUBLE_COLUMNS = [n for n, t in PANEL_FIELDS if isinstance(t, T.DoubleType)]

FIXES_SCHEMA = T.StructType(
    [
        T.StructField("date_from", T.DateType(), True),
        T.StructField("date_to", T.DateType(), True),
        T.StructField("unit_id", T.LongType(), True),
    ]
)

# Source labels; training rows come first in a unit's combined history.
TRAIN = "train"
SCORE = "score"

# Roles of the panel columns.
ENTITY = "unit_id"
DATE = "reading_date"
SEQ = "line_no"
SIGNAL = "var1"
TARGET = "target"
FLAG = "var16"
KIND = "var27"

# The event being forecast: first day after maintenance of kind 6.
EVENT_KIND = 6
# Events dated before this day train the models; the rest are forecast.
DEFAULT_CUTOFF = "2017-01-01"

# Value domains used by validation: (column, low, high); None means unbounded.
DOMAINS: list[tuple[str, int | None, int | None]] = (
    [(c, 0, 1) for c in ("var0", "var10", "var11", "var12", "var13", "var16", "var17", "var18", "var21")]
    + [("var25", 0, 2), ("var27", 0, 13)]
    + [(c, 0, None) for c in ("var14", "var19", "var20")]
)

# The 42 model features, in model order.
FEATURES: list[str] = (
    ["var1"]
    + [f"var1_{k}" for k in range(1, 6)]
    + ["var1_min"]
    + [f"log_target_{k}" for k in range(1, 16)]
    + ["log_target_min", "log_target_median", "var2", "var3", "log_var20"]
    + [f"month_{m}" for m in range(1, 13)]
    + ["var1_over_1", "var1_over_min", "log_var1_over_1"]
)
