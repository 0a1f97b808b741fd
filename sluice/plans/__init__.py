"""Jobs over stored tables: each takes a session and the folder of input tables.

Every function here reads the tables it needs with ``sluice.sources.tables``
and returns a lazy DataFrame; nothing is collected to the driver.
"""
