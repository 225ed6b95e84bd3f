"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames of documents, pages or chat
turns, together with the job that runs it over whole stored tables.  The
package uses only general helpers of the library and nothing else imports it.
"""
