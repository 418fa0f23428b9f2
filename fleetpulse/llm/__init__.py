"""Operators that turn raw text into training data for language models.

* ``exact_dedup``     -- persistent digest index; one row of each set of equal texts stays
* ``secret_scan``     -- credentials, by pattern and by sliding-window entropy
* ``chat_format``     -- conversations to text segments with loss flags
* ``quality``         -- ordinal quality model: expected grade and tail probability
* ``pii``             -- personal data, expanded from anchors
* ``line_dedup``      -- lines repeated across documents, up to one edited word
* ``near_dup``        -- n-gram Jaccard join over MinHash bands
* ``decontaminate``   -- benchmark items inside documents, by window SimHash
* ``packing``         -- documents to fixed-size training sequences
* ``token_files``     -- token ids as grammar-compressed, randomly readable files
* ``license_scan``    -- licence phrases, and licence texts by set containment
* ``spelling``        -- words one letter apart, grouped by permuterm rotations
* ``prefix_trie``     -- the tree of beginnings that conversations share
* ``queries``         -- each operator applied to a folder of tables

The operators take DataFrames and column names; nothing else in the library imports them.
"""
