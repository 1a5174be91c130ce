"""SQL expressions for reading MLlib vectors without converting sparse vectors to dense."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, arrays_zip, inline, lit, unwrap_udt


def vector_indices(vector: Column | str) -> Column:
    """Return the stored indices of a sparse vector in ascending order."""
    return unwrap_udt(vector)["indices"]


def vector_values(vector: Column | str) -> Column:
    """Return the stored values of a vector, including explicit zeros."""
    return unwrap_udt(vector)["values"]


def explode_vector(vector: Column | str) -> Column:
    """Explode a sparse vector into one (index, value) row per stored entry."""
    return inline(arrays_zip(vector_indices(vector), vector_values(vector)))


def vector_sum(vector: Column | str) -> Column:
    """Sum a vector's values in index order so that the result is deterministic."""
    return aggregate(vector_values(vector), lit(0.0), lambda acc, value: acc + value)
