"""Two-bit variant-major genotype packing (the .bed layout) and its parallel decoder.

Layout: magic bytes 6c 1b 01, then per variant ceil(n/4) bytes; sample j sits
in byte j div 4 at bits 2 (j mod 4), low bits first. Codes 0, 1, 2, 3 mean a1
count 2, missing, 1, 0. Variants are independent byte ranges, so decoding runs
in parallel over variant rows; padding bits of the last byte never yield rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAGIC = bytes([0x6C, 0x1B, 0x01])
# a1 count -> two-bit code, and code -> a1 count (None = missing).
CODE_OF_DOSAGE = {2: 0, 1: 2, 0: 3}
DOSAGE_OF_CODE = {0: 2, 1: None, 2: 1, 3: 0}


def pack_variant(dosages: list, n: int) -> bytes:
    """Bytes of one variant for n samples; None means missing."""
    out = bytearray([0x55] * ((n + 3) // 4))
    for j, d in enumerate(dosages):
        code = 1 if d is None else CODE_OF_DOSAGE[int(d)]
        b, s = divmod(j, 4)
        out[b] = (out[b] & ~(3 << (2 * s))) | (code << (2 * s))
    return bytes(out)


def unpack_variant(payload: bytes, n: int) -> np.ndarray:
    """Dosages (float, NaN for missing) of n samples from one variant's bytes."""
    arr = np.frombuffer(payload, dtype=np.uint8)
    codes = ((arr[:, None] >> (2 * np.arange(4))) & 3).reshape(-1)[:n]
    lut = np.array([2.0, np.nan, 1.0, 0.0])
    return lut[codes]


def decode_file_bytes(data: bytes, n_samples: int, n_variants: int) -> np.ndarray:
    """Whole-file decode (variants x samples) after checking the magic bytes."""
    if data[:3] != MAGIC:
        raise ValueError("not a variant-major two-bit genotype file")
    per = (n_samples + 3) // 4
    return np.vstack([unpack_variant(data[3 + v * per: 3 + (v + 1) * per], n_samples) for v in range(n_variants)])


def sample_index(clean: DataFrame) -> DataFrame:
    """Per cohort, samples in (fid, iid) order numbered from 0 (the sample file's line order)."""
    from cohortstack.operators.ordering import number_rows

    s = clean.select("cohort", "fid", "iid").distinct()
    return number_rows(s, [F.col("fid"), F.col("iid")], ["cohort"], "_j").withColumn("_j", F.col("_j") - 1)


def variant_index(clean: DataFrame, variants: DataFrame) -> DataFrame:
    """Per cohort, its variants in (chrom, pos, snp) order numbered from 0."""
    from cohortstack.operators.ordering import number_rows

    v = variants.groupBy("snp").agg(F.min(F.struct("chrom", "pos")).alias("_cp")).select("snp", "_cp.chrom", "_cp.pos")
    cv = clean.select("cohort", "snp").distinct().join(v, "snp")
    return number_rows(cv, [F.col("chrom"), F.col("pos"), F.col("snp")], ["cohort"], "_v").withColumn("_v", F.col("_v") - 1)


def pack_calls(clean: DataFrame, variants: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Packed rows (cohort, _v, snp, payload) plus the sample and variant indexes."""
    si = sample_index(clean)
    vi = variant_index(clean, variants)
    n = si.groupBy("cohort").agg(F.count(F.lit(1)).alias("_n"))
    code = (F.when(F.col("dosage") == 2, 0).when(F.col("dosage") == 1, 2).when(F.col("dosage") == 0, 3).otherwise(1))
    j = clean.join(si, ["cohort", "fid", "iid"]).join(vi.select("cohort", "snp", "_v"), ["cohort", "snp"])
    # Each byte starts as 0x55 (all missing) and present calls replace their two bits.
    delta = (code.cast("int") - 1) * F.pow(F.lit(4), F.col("_j") % 4).cast("int")
    per_byte = j.groupBy("cohort", "_v", "snp", (F.col("_j") / 4).cast("int").alias("_b")).agg(
        (F.lit(0x55) + F.sum(delta)).cast("int").alias("_val"))
    rows = per_byte.groupBy("cohort", "_v", "snp").agg(F.map_from_entries(F.collect_list(F.struct("_b", "_val"))).alias("_m"))
    rows = rows.join(n, "cohort")
    nbytes = F.floor((F.col("_n") + 3) / 4).cast("int")
    dense = F.transform(F.sequence(F.lit(0), nbytes - 1), lambda i: F.coalesce(F.try_element_at(F.col("_m"), i), F.lit(0x55)))
    packed = rows.select("cohort", "_v", "snp", "_n", dense.alias("_bytes"))

    def to_binary(pdf_iter):
        for pdf in pdf_iter:
            pdf = pdf.copy()
            pdf["payload"] = [bytes(bytearray(int(x) & 0xFF for x in b)) for b in pdf["_bytes"]]
            yield pdf[["cohort", "_v", "snp", "_n", "payload"]]

    out = packed.mapInPandas(to_binary, "cohort string, _v long, snp string, _n long, payload binary")
    return out, si, vi


def decode_packed(packed: DataFrame, samples: DataFrame) -> DataFrame:
    """Long calls (cohort, fid, iid, snp, dosage) from packed variant rows, decoded in parallel."""

    def decode(pdf_iter):
        for pdf in pdf_iter:
            for cohort, snp, n, payload in zip(pdf["cohort"], pdf["snp"], pdf["_n"], pdf["payload"]):
                d = unpack_variant(bytes(payload), int(n))
                yield pd.DataFrame({
                    "cohort": cohort, "snp": snp, "_j": np.arange(int(n), dtype=np.int64),
                    "dosage": pd.array(d, dtype="Float64").astype("Int8"),
                })

    long = packed.mapInPandas(decode, "cohort string, snp string, _j long, dosage tinyint")
    return long.join(samples, ["cohort", "_j"]).select("cohort", "fid", "iid", "snp", "dosage")
