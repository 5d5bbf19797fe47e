"""Jobs and reports built from the sources and operators.

Every query is a function ``(spark, location) -> DataFrame``; see ``nightledger.site``.
"""
