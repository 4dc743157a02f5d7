"""Settings that jobs rely on."""

from contrail.session import COMPILED_METHOD_BYTES, METHOD_SIZE_CONF
from contrail.sources.tables import read_table, read_weather


def test_reading_a_table_keeps_generated_methods_small_enough_to_compile(spark, sf0001):
    for read in (lambda s: read_table(s, sf0001, "flights"), lambda s: read_weather(s, sf0001)):
        fresh = spark.newSession()
        read(fresh)
        assert int(fresh.conf.get(METHOD_SIZE_CONF)) == COMPILED_METHOD_BYTES
        fresh.conf.set(METHOD_SIZE_CONF, "20000")
        read(fresh)
        assert fresh.conf.get(METHOD_SIZE_CONF) == "20000"
