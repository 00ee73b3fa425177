"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from shoplens.functions.money import (
    cents, from_cents, margin_pct, money_sum, round2, sum_cents,
)
from shoplens.functions.ean import ean_kind, ean_number, ean_padded
