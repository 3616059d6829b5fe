"""64-bit string signatures of feature values, as native expressions.

A signature packs a string's code points into two 32-bit halves ``hi`` and
``lo``:

* NULL or '' gives 0.
* Up to 4 code points: ``hi = sum c_i * 256**i``, ``lo = 0``.
* 5 to 8: ``hi`` from the first four, ``lo`` the same way from the rest.
* Longer: ``hi = sum c_i * T1[i % 256] mod 2**32`` and
  ``lo = sum c_i * T2[i % 256] mod 2**32``.

The signature is ``hi * 2**32 + lo``, kept as its low 64 bits.  The slot
form swaps the halves, folds the top 16 bits into the low 48 and puts a
slot prefix on top, so that ids of different slots never collide.

Everything uses shifts and masks: multiplication overflow would raise under
ANSI mode, while shifts wrap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MASK32 = (1 << 32) - 1
MASK48 = (1 << 48) - 1

# Multiplier tables for long strings, generated by their rule:
# T1[i] = 256**(i+1) mod 16777213 and T2[i] = 15824477 * 256**i mod 16777199.
T1_MODULUS = 16777213
T2_MODULUS = 16777199
T2_FACTOR = 15824477
SIGN_TABLE_1 = tuple(pow(256, i + 1, T1_MODULUS) for i in range(256))
SIGN_TABLE_2 = tuple(T2_FACTOR * pow(256, i, T2_MODULUS) % T2_MODULUS
                     for i in range(256))


def _pack(s: Column, start: int, count: int) -> Column:
    """sum cp[start + j] * 256**j over up to ``count`` code points of ``s``.

    ``substring`` counts code points and ``ascii`` of an empty string is 0,
    so positions past the end add nothing.
    """
    total = F.lit(0).cast("long")
    for j in range(count):
        c = F.ascii(F.substring(s, start + j + 1, 1)).cast("long")
        total = total + F.shiftleft(c, 8 * j)
    return total


def _table_sum(cps: Column, table: tuple[int, ...]) -> Column:
    """sum cps[i] * table[i % 256] mod 2**32, reduced at every step."""
    tab = F.expr("array(" + ", ".join(f"{t}L" for t in table) + ")")
    return F.aggregate(
        cps, F.struct(F.lit(0).cast("long").alias("acc"),
                      F.lit(0).alias("i")),
        lambda s, c: F.struct(
            F.pmod(s["acc"] + c.cast("long") * F.get(tab, F.pmod(s["i"], F.lit(256))),
                   F.lit(1 << 32)).alias("acc"),
            (s["i"] + 1).alias("i")),
        lambda s: s["acc"])


def code_points(s: Column) -> Column:
    """The code points of a string, as ints."""
    return F.transform(F.split(s, ""), lambda ch: F.ascii(ch))


def sign_halves(s: Column) -> tuple[Column, Column]:
    """The (hi, lo) halves of a string's signature as longs."""
    n = F.char_length(s)
    empty = s.isNull() | (n == 0)
    hi = (F.when(empty, F.lit(0).cast("long"))
          .when(n <= 8, _pack(s, 0, 4))
          .otherwise(_table_sum(code_points(s), SIGN_TABLE_1)))
    lo = (F.when(empty | (n <= 4), F.lit(0).cast("long"))
          .when(n <= 8, _pack(s, 4, 4))
          .otherwise(_table_sum(code_points(s), SIGN_TABLE_2)))
    return hi, lo


def _low64_of_shift_add(high: Column, low: Column) -> Column:
    """Low 64 bits of ``high * 2**32 + low`` for non-negative longs < 2**62."""
    carry = F.shiftright(low, 32)
    return F.shiftleft(high + carry, 32).bitwiseOR(low.bitwiseAND(F.lit(MASK32)))


def sign_string(s: Column) -> Column:
    """The 64-bit signature of a string, as a signed long bit pattern."""
    hi, lo = sign_halves(s)
    return _low64_of_shift_add(hi, lo)


def sign_slot_value(s: Column, prefix: Column) -> Column:
    """Slot-form id: the swapped signature folded to 48 bits, ``prefix`` on top."""
    hi, lo = sign_halves(s)
    # S = hi * 2**32 + lo; H = floor(S / 2**32); L = S mod 2**32.
    big_h = hi + F.shiftright(lo, 32)
    big_l = lo.bitwiseAND(F.lit(MASK32))
    # v = L * 2**32 + H, kept to its low 64 bits (all later steps need only those).
    v = _low64_of_shift_add(big_l, big_h)
    t = F.shiftrightunsigned(v, 48).bitwiseAND(F.lit(0xFFFF))
    x = v.bitwiseAND(F.lit(MASK48))
    for shift in (0, 8, 16, 24, 32):
        x = x.bitwiseXOR(F.shiftleft(t, shift))
    return F.shiftleft(prefix.cast("long"), 48).bitwiseOR(x)


def sign_slot_array(values: Column, prefixes: Column) -> Column:
    """``sign_slot_value`` over an array of strings with an array of prefixes.

    Staged as separate ``transform`` passes (halves, swapped value, fold
    inputs, fold) so that each intermediate is computed once per element:
    expressions inside lambdas share no common subexpressions.
    """
    halves = F.transform(
        F.arrays_zip(values.alias("s"), prefixes.alias("p")),
        lambda z: F.struct(*(c.alias(n) for c, n in zip(sign_halves(z["s"]), ("hi", "lo"))),
                           z["p"].alias("p")))
    swapped = F.transform(halves, lambda h: F.struct(
        _low64_of_shift_add(h["lo"].bitwiseAND(F.lit(MASK32)),
                            h["hi"] + F.shiftright(h["lo"], 32)).alias("v"),
        h["p"].alias("p")))
    parts = F.transform(swapped, lambda a: F.struct(
        F.shiftrightunsigned(a["v"], 48).bitwiseAND(F.lit(0xFFFF)).alias("t"),
        a["v"].bitwiseAND(F.lit(MASK48)).alias("x"), a["p"].alias("p")))

    def fold(b: Column) -> Column:
        x = b["x"]
        for shift in (0, 8, 16, 24, 32):
            x = x.bitwiseXOR(F.shiftleft(b["t"], shift))
        return F.shiftleft(b["p"].cast("long"), 48).bitwiseOR(x)
    return F.transform(parts, fold)
