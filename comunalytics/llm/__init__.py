"""Operators that prepare text for training language models, each a DataFrame-to-DataFrame job.

* ``language_model``    scores texts with a log-bilinear model learned from the same corpus
* ``spot_signatures``   fingerprints from word chains behind common words, and their comparison
* ``ngram_join``        near-duplicate documents by five-word shingles
* ``fuzzy_lines``       removal of lines that repeat, exactly or nearly, anywhere in the corpus
* ``packing``           documents cut and packed into training sequences of a fixed window
* ``main_text``         main text of web pages
* ``quality``           rejection of documents with unusual text statistics
* ``web_archive``       WARC files written and read back as a table of payload chunks
* ``repeated_passages`` removal of passages that occur in an earlier document
* ``repeated_strings``  exact removal of 50-byte strings that an earlier document has
* ``mixing``            sampling of documents so that sources reach target weights
* ``conversation_repair`` cheapest edits that turn damaged conversations into sound ones
* ``hard_negatives``    rows of another label that score just below an anchor's positives

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Tasks that run Python carry this package's code with them, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
