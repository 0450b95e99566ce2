import operator
import random
from functools import reduce

from eventweir.llm.unrolled import array_xor
from tests.support import rows


def test_array_xor_includes_each_element_once_around_unroll_boundaries(spark):
    rng = random.Random(0)
    sizes = (0, 1, 15, 16, 17, 127, 128, 129, 1000)
    arrays = [
        (size, [rng.getrandbits(64) - 2**63 for _ in range(size)]) for size in sizes
    ]
    df = spark.createDataFrame(arrays, "size int, numbers array<long>")
    result_df = df.select(
        "size", array_xor("numbers", "shiftright({0}, 1)").alias("bits")
    )
    assert rows(result_df) == [
        (size, reduce(operator.xor, [number >> 1 for number in numbers], 0))
        for size, numbers in arrays
    ]
