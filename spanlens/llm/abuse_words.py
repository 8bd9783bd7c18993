"""English, German, French and Spanish word lists for detecting toxicity without labelled data."""

# Personal insults.
INSULTS = """
    idiot idiots idiotic stupid moron morons imbecile dumb fool fools loser losers jerk pathetic worthless useless
    disgusting ugly scum scumbag trash garbage filth clown creep freak liar coward
    dumm dummkopf trottel depp vollidiot abschaum versager widerlich erbärmlich
    idiote imbécile crétin abruti débile stupide minable ordure
    idiota imbécil estúpido estúpida tonto inútil asqueroso escoria basura
""".split()

# Swear words and obscenities.
PROFANITY = """
    fuck fucking fucked fucker motherfucker shit shitty bullshit crap damn asshole bastard bitch cunt prick wanker
    whore slut
    scheiße scheisse arsch arschloch wichser schlampe hurensohn verdammt
    merde putain connard connasse salaud salope enculé
    mierda joder puta cabrón gilipollas pendejo coño
""".split()

# Words that threaten or wish harm.
THREATS = """
    kill murder stab shoot strangle choke punch hurt destroy hate
    töten umbringen erschießen hasse
    tuer crever frapper déteste
    matar mataré muérete odio
""".split()

# Second-person words, which address the reader directly.
SECOND_PERSON = """
    you your yours yourself yourselves ur
    du dich dir dein deine euch
    tu toi ton ta tes vous votre
    tú tus eres usted ustedes vosotros
""".split()
