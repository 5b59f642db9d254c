"""storepulse: Spark-native batch jobs for a store-scoped retail recommendation and ad platform.

Operators are lazy ``DataFrame -> DataFrame`` functions planned by Catalyst; jobs in
``storepulse.plans`` bind them to the raw tables described in the README.
"""

__version__ = "0.1.0"
