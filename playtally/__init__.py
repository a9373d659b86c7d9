"""playtally: Spark jobs over a game-action log and a short-message log.

The package is a set of DataFrame -> DataFrame functions grouped by area:

* ``sources``   readers for landed tables and raw JSON record files
* ``functions`` column expressions (tokenizer, message pricing, rendering)
* ``operators`` batch reports over game actions and messages
* ``plans``     whole jobs (read files, compute, write text), merges, CLI
* ``streaming`` Structured Streaming versions of the running reports
* ``sinks``     text and JSON writers
"""

__version__ = "0.1.0"
