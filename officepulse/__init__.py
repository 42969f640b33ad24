"""Phone, web chat and email reporting for a network of advice offices, on Apache Spark.

* ``plans`` contains the reports and batch jobs, and ``streaming`` their streaming counterparts.
* ``operators`` and ``functions`` contain shared DataFrame transformations and Column expressions.
* ``sources`` reads and writes directories, delimited text, databases and stored tables.
"""

from officepulse.periods import Period
from officepulse.rules import Conventions, ReportRules
from officepulse.session import build_session
from officepulse.sources.tables import Tables

__all__ = ["Conventions", "Period", "ReportRules", "Tables", "build_session"]
