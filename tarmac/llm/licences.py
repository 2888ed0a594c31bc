"""Licence notices in documents, by a trained paragraph classifier.

Paragraphs become sparse vectors of hashed words and word pairs. A multinomial
logistic regression, trained on a small table of notices and ordinary
sentences, gives each family's probability. A family stands if it passes a
threshold, fitted to notices in wording that the model was not trained on, and
if the paragraph has the words of one of the family's notices. Any other
paragraph that places a work under a licence is a notice of an unknown family.
All of it runs as Spark expressions and Spark ML transforms.
"""

from __future__ import annotations

import re
from functools import reduce
from math import ceil

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.texts import documents

UNKNOWN = "unknown"

#: Usual notices of each family, for training and as the templates that confirm
#: a prediction.
NOTICES = {
    "apache": (
        "Licensed under the Apache License, Version 2.0", "under the terms of the Apache License 2.0", "SPDX-License-Identifier: Apache-2.0",
    ),
    "mit": ("Released under the MIT License", "licensed under the MIT license", "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    "gpl": ("licensed under the GNU General Public License, version 3", "under the terms of the GNU General Public License as published by the Free Software Foundation",
            "SPDX-License-Identifier: GPL-3.0-or-later", "licensed under the GPL version 2"),
    "lgpl": ("licensed under the GNU Lesser General Public License, version 2.1", "SPDX-License-Identifier: LGPL-3.0-or-later", "licensed under the LGPL version 3",
             "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    "agpl": ("licensed under the GNU Affero General Public License, version 3", "SPDX-License-Identifier: AGPL-3.0-only", "licensed under the AGPL version 3",
             "under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    "isc": ("Released under the ISC License", "SPDX-License-Identifier: ISC",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    "epl": ("made available under the terms of the Eclipse Public License 2.0", "licensed under the Eclipse Public License, version 1.0", "SPDX-License-Identifier: EPL-2.0"),
    "bsd": ("Licensed under the BSD 3-Clause License", "Redistribution and use in source and binary forms, with or without modification, are permitted",
            "SPDX-License-Identifier: BSD-3-Clause"),
    "mpl": ("subject to the terms of the Mozilla Public License, v. 2.0", "licensed under the Mozilla Public License, version 2.0", "SPDX-License-Identifier: MPL-2.0"),
    "cc0": ("Released under CC0 1.0", "dedicated to the public domain under the Creative Commons CC0 1.0 Universal dedication", "SPDX-License-Identifier: CC0-1.0"),
    "cc-by": ("Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    "cc-by-sa": ("Licensed under CC BY-SA 4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    "cc-by-nc": ("Licensed under CC BY-NC 4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
}

#: Notices in other words, kept out of training. They set the threshold.
UNSEEN_NOTICES = {
    "apache": ("This file is made available under version 2.0 of the Apache License",),
    "mit": ("Distributed under the terms of the MIT License",),
    "gpl": ("You may copy it under the GNU General Public License, version 2 or later",),
    "lgpl": ("You may copy it under the GNU Lesser General Public License, version 3 or later",),
    "agpl": ("You may copy it under the GNU Affero General Public License, version 3 or later",),
    "isc": ("Distributed under the terms of the ISC License",),
    "epl": ("Distributed under the Eclipse Public License 2.0",),
    "bsd": ("Distributed under the BSD 3-Clause License",),
    "mpl": ("You may copy it under the Mozilla Public License, version 2.0",),
    "cc0": ("No rights reserved, published under CC0 1.0",),
    "cc-by": ("You may share it under the Creative Commons Attribution 4.0 International License",),
    "cc-by-sa": ("You may share it under the Creative Commons Attribution-ShareAlike 4.0 International License",),
    "cc-by-nc": ("You may share it under the Creative Commons Attribution-NonCommercial 4.0 International License",),
    UNKNOWN: ("Distributed under the PostgreSQL License", "licensed under the Academic Free License, version 3.0"),
}

#: Notices of licences outside the families.
OTHER_NOTICES = (
    "Licensed under the Boost Software License, Version 1.0", "Released under the zlib License", "licensed under the Artistic License 2.0",
    "under the terms of the European Union Public Licence", "SPDX-License-Identifier: Zlib", "Released under the Open Font License",
    "licensed under the Open Database License", "Licensed under the Python Software Foundation License",
)

#: What places a work under some licence. An unknown notice has all words of one.
LICENSING = ("licensed under license", "released under license", "distributed under license", "under the terms of license", "under the terms of licence", "SPDX-License-Identifier")

#: Sentences that are no notice, some of them close to one.
OTHERS = (
    "All rights reserved.", "Copyright the authors.", "This software is proprietary and confidential.", "You need a driving licence to rent a car.",
    "The fishing licence costs ten pounds a year.", "Licensed under the terms of our customer agreement.", "Released under a new name in spring.",
    "The restaurant is licensed to sell alcohol.", "This work is not free.", "The general public is welcome.", "Version 2.0 of the programme is out.",
    "The Apache helicopter landed at noon.", "MIT is a university in Cambridge.", "The software foundation met in May.", "Permission to land was granted.",
    "The train leaves from the second platform.", "It was a bright cold day and the clocks were striking.", "She works at the public library.",
    "Das ist ein ganz normaler Satz ohne Lizenz.", "Ceci est une phrase ordinaire de la page.", "Esta es una frase normal de la página.",
    "The source of the river is in the hills.", "Use of this form is free of charge.", "International trade grew by 4.0 percent.", "A copy of the letter is attached.",
    "See section 3 of the general terms.", "The creative team presented its work.", "by the way, 2 of 3 people agree", "the of and to in a is that", "1 2 3 4 5 6 7 8 9 0",
)
FRAMES = ("{}", "{}.", "This work is {}.", "Copyright 2021 The Authors. {}.", "{} (see the LICENSE file for details).", "The code in this project is {}; use it freely.", "Unless noted otherwise, all of our texts and pictures are {}.")

#: The classes of the model: each family, unknown notices, ordinary text.
NO_NOTICE = "no notice"
CLASSES = [*NOTICES, UNKNOWN, NO_NOTICE]

FEATURES = 1 << 14
#: Share of a notice's words that a paragraph must have. Version numbers and the
#: words that notices of all licences use don't count.
CONFIRMED = 0.7
SHARED_WORDS = frozenset("licensed released under the terms of version v made available subject to as published spdx identifier".split())


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _vectors(rows: DataFrame, text: str = "paragraph") -> DataFrame:
    """Add ``words`` and ``features``, the hashed words and word pairs."""
    rows = rows.withColumn("words", _words(F.col(text)))
    pairs = F.zip_with("words", F.slice("words", 2, 1 << 30), lambda a, b: F.concat(a, F.lit(" "), b))
    terms = rows.withColumn("terms", F.concat("words", F.array_compact(pairs)))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="terms", outputCol="features").transform(terms).drop("terms")


def labelled_notices(spark: SparkSession) -> DataFrame:
    """The training table: ``paragraph``, ``label`` (the family's place in
    ``CLASSES``) and ``held_out``. No held-out wording occurs in training."""
    seen = {**NOTICES, UNKNOWN: OTHER_NOTICES}
    rows = [
        (frame.format(notice), CLASSES.index(name), held_out)
        for table, held_out in ((seen, False), (UNSEEN_NOTICES, True)) for name, notices in table.items() for notice in notices for frame in FRAMES
    ]
    rows += [(text, CLASSES.index(NO_NOTICE), i % 3 == 2) for i, text in enumerate(OTHERS) for _ in range(4)]
    structs = [F.struct(F.lit(t).alias("paragraph"), F.lit(float(n)).alias("label"), F.lit(h).alias("held_out")) for t, n, h in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


def _family_probability() -> Column:
    """The probability of the likeliest family."""
    return F.array_max(F.slice(vector_to_array("probability"), 1, len(NOTICES)))


def train(spark: SparkSession) -> tuple[LogisticRegressionModel, float]:
    """The classifier, and the probability from which a family is accepted:
    halfway between the held-out notices of families and all other held-out
    paragraphs that the model takes for ordinary text or unknown notices."""
    rows = _vectors(labelled_notices(spark)).cache()
    model = LogisticRegression(regParam=0.002, maxIter=60, standardization=False).fit(rows.where("not held_out"))
    ranges = model.transform(rows.where("held_out")).groupBy((F.col("label") >= len(NOTICES)).alias("other"))
    found = {r.other: r for r in ranges.agg(F.percentile(_family_probability(), 0.05).alias("low"), F.percentile(_family_probability(), 0.95).alias("high")).collect()}
    rows.unpersist()
    return model, (found[False].low + found[True].high) / 2


def classified(paragraphs: DataFrame, model: LogisticRegressionModel, threshold: float) -> DataFrame:
    """Add ``licence`` (a family, ``unknown`` for a notice of no known family,
    or null for other text) and ``probability`` that it is right."""
    scored = model.transform(_vectors(paragraphs)).withColumn("each", vector_to_array("probability")).withColumn("best", _family_probability())
    names = F.array(*[F.lit(n) for n in NOTICES])
    scored = scored.withColumn("family", F.element_at(names, F.array_position("each", F.col("best")).cast("int")))

    def has(words: set[str], share: float) -> Column:
        return F.size(F.array_intersect(F.array(*[F.lit(w) for w in sorted(words)]), "words")) >= F.lit(ceil(share * len(words)))

    any_of = lambda conditions: reduce(Column.__or__, conditions)
    spelled = lambda notice: set(re.findall(r"[^\W_]+", notice.lower()))
    own = lambda notice: {w for w in spelled(notice) - SHARED_WORDS if not w.isdigit()}
    confirmed = any_of((F.col("family") == n) & any_of(has(own(t), CONFIRMED) for t in notices) for n, notices in NOTICES.items())
    ordinary = F.element_at("each", CLASSES.index(NO_NOTICE) + 1)
    licence = F.when((F.col("best") >= threshold) & confirmed, F.col("family")).when((ordinary < 0.5) & any_of(has(spelled(t), 1) for t in LICENSING), UNKNOWN)
    named = scored.withColumn("licence", licence)
    sure = F.when(F.col("licence") == UNKNOWN, 1 - ordinary).when(F.col("licence").isNull(), ordinary).otherwise(F.col("best"))
    return named.withColumn("probability", sure).drop("words", "features", "rawPrediction", "prediction", "each", "best", "family")


def with_licences(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``licences`` (families found, sorted;
    ``unknown`` stands for notices of no known family), ``n_notices`` (paragraphs
    that are notices) and ``probability`` (of the surest notice; null if there is
    none).

    A paragraph is a line. A null or empty text has none. Repeated rows stay
    repeated. Other columns are not read.
    """
    model, threshold = train(docs.sparkSession)
    lines = F.explode_outer(F.split(F.col("text").cast("string"), "\n")).alias("paragraph")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = classified(rows.select("row", "doc_id", lines).withColumn("paragraph", F.coalesce("paragraph", F.lit(""))), model, threshold)
    notice = F.col("licence").isNotNull()
    return found.groupBy("row", "doc_id").agg(
        F.sort_array(F.collect_set(F.when(notice, F.col("licence")))).alias("licences"),
        F.count(F.when(notice, 1)).alias("n_notices"),
        F.max(F.when(notice, F.col("probability"))).alias("probability"),
    ).drop("row")


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licences that each document says it is under."""
    return with_licences(documents(spark, source_dir))
