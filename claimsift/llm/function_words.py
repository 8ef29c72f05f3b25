"""Stop word lists for English, German, French and Spanish, one language per line."""

# Articles and forms of "to be".
ANCHOR_WORDS = tuple("""
    the a an is are was were be
    der die das den dem ein eine ist sind
    le la les un une est sont
    el los las una es son
    """.split())

# Anchor words plus conjunctions, prepositions, pronouns and negations.
STOP_WORDS = ANCHOR_WORDS + tuple("""
    and or but of to in on at by for from with as it this that not
    und oder aber von zu im auf für mit als des sich nicht
    et ou mais de du à au en dans sur par pour avec qui que ne pas
    y o pero del al por para con se su lo no
    """.split())
