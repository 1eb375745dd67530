"""The reports and jobs. Each takes the Spark session and a ``source`` (a
folder of tables or a loaded ``Tables`` bundle) plus its own parameters and
returns a DataFrame; jobs that write outputs return what they wrote."""
