"""filmfold: a Spark-native catalogue pipeline for landed movie documents.

Landed JSON documents are validated and normalised into a silver layer, enriched
into a gold layer, nested back into served documents, explored with summary
statistics and used to train classifiers.  Every step is a DataFrame function.
"""

__version__ = "0.1.0"
