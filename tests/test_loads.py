"""CSV loading checked against an independent, plain-Python reading of the
same records."""

import datetime as dt
import itertools
import re
import tempfile
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from orderlens import schema as S
from orderlens.sources.defaults import apply_defaults
from orderlens.sources.tables import read_orders
from tests.oracle import rows_of


def split_record(text):
    """Fields of one CSV record, or None when it is not well-formed."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, value = i + 1, []
            while True:
                if j >= n:
                    return None
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        value.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                value.append(text[j])
                j += 1
            fields.append("".join(value))
            i = j
        else:
            j = i
            while j < n and text[j] not in ',"':
                j += 1
            if j < n and text[j] == '"':
                return None
            fields.append(text[i:j] if j > i else None)
            i = j
        if i == n:
            return fields
        if text[i] != ",":
            return None
        i += 1


def check_field(raw, spec):
    if raw is None:
        return None, None
    if spec.kind in ("long", "int"):
        t = raw.strip(" ")
        if not re.fullmatch(r"[+-]?[0-9]+", t):
            return None, "unparsable"
        v = int(t)
        bound = 2**63 if spec.kind == "long" else 2**31
        return (v, None) if -bound <= v < bound else (None, "overflow")
    if spec.kind == "date":
        t = raw.strip(" ")
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
            return None, "unparsable"
        try:
            return dt.date.fromisoformat(t), None
        except ValueError:
            return None, "unparsable"
    if spec.kind == "decimal":
        t = raw.strip(" ")
        if not re.fullmatch(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)", t):
            return None, "unparsable"
        try:
            v = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        except InvalidOperation:
            return None, "overflow"
        return (v, None) if abs(v) < 10**spec.digits else (None, "overflow")
    return raw, ("too_long" if len(raw.rstrip(" ")) > spec.length else None)


def norm_rows(rows):
    return sorted(rows_of_python(rows), key=repr)


def rows_of_python(rows):
    from tests.oracle import norm

    return [tuple(norm(x) for x in r) for r in rows]


def _records(spark, rows):
    return spark.createDataFrame(rows, "record_id long, file_name string, record_no int, text string")


CUSTOMER_HEADER = ",".join(S.CUSTOMER_COLUMNS)
ORDER_HEADER = ",".join(S.ORDER_COLUMNS)


def _customer(cid, tier="Gold", first="Ana", age="30"):
    # Made-up customer records for the test.
    return f"{cid},{first},Lee,{age},F,2024-01-02,{tier},Paris,IDF,France,Email,Mobile,Yes"


def _order(oid, cid, quantity="1"):
    return f"{oid},{cid},2024-03-04,Books,\"Book, \"\"red\"\"\",{quantity},10.00,0,10.00,4.99,0.70,15.69,Card,Delivered,Standard,Web,,3,5"


def test_apply_defaults(spark, sf_odd):
    orders = read_orders(spark, sf_odd)
    assert rows_of(apply_defaults(orders)) == rows_of(orders)
    filled = apply_defaults(orders.drop("discount_percent"))
    assert filled.columns == S.ORDER_COLUMNS
    assert {r[0] for r in filled.select("discount_percent").distinct().collect()} == {Decimal("0.00")}
    with pytest.raises(ValueError):
        apply_defaults(orders.drop("order_id"))


def _filter_conditions(df, capsys) -> list[str]:
    capsys.readouterr()
    df.explain("formatted")
    plan = capsys.readouterr().out
    return [line for line in plan.splitlines() if line.strip().startswith("Condition :")]
