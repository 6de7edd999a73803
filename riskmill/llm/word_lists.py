"""Short lists of common English words, each stored as a whitespace-separated string."""

FUNCTION_WORDS = """a about after all also an and any are as at be because before both but by can
    could did do does each every for from had has have he her here him his how i if in into is it
    its many me more much my no not now of on only or other our she should since so some than that
    the their them then there these they this those to up was we were what when where which while
    who why will with would you your"""

GIVEN_NAMES = """ahmed aisha alex ali alice amanda ana andrew anna anthony barbara ben bob brian
    carlos carmen carol charles chen chris claire daniel david elena elizabeth emily emma eric
    fatima george hannah hans helen hiroshi isabel ivan jack james jane janet jean jennifer jessica
    john jose joseph juan julia karen kevin laura linda lisa lucia luis lukas maria marie mark mary
    matthew michael miguel mohammed nancy olga olivia omar pablo patricia paul pedro peter pierre
    priya raj richard robert sandra sarah sofia sophie stefan steven susan thomas tom wei william"""

NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion dozen half"""

UNITS = """millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches
    foot feet yard mile milligram gram kilogram ounce pound ton tonne milliliter millilitre liter
    litre cup pint gallon second minute hour day week month year cent dollar euro rupee yen degree
    percent acre hectare"""

# Abbreviations that are treated as units only when they follow a number.
UNIT_SYMBOLS = (
    "mm cm m km ft mi mg g kg oz lb lbs ml l s sec min h hr hrs mph kph usd eur gbp"
)

INSULTS = """awful bastard clown coward creep cretin crook degenerate despicable disgrace disgusting
    dumb dunce filth filthy fool freak garbage hypocrite idiot idiotic ignorant imbecile incompetent
    jerk liar loser lunatic moron parasite pathetic pig scum scumbag stupid trash ugly useless
    vermin vile worthless"""

PROFANITIES = """arse ass asshole bitch bollocks bullshit crap cunt damn dick fuck fucked fucker
    fucking piss prick shit shitty slut twat wanker whore"""

THREATS = (
    "choke destroy die exterminate hang hate hurt kill murder punch shoot stab strangle"
)

# Second-person pronouns in English, French, German and Spanish.
SECOND_PERSON = (
    "you your yours yourself u ur tu toi vous dich dir dein tú usted ustedes vosotros"
)

# Words commonly used in identifiers, file names and placeholders.
IDENTIFIER_WORDS = """account action adapter admin api app array asset auth backup base buffer build
    builder button cache change check class client code component config connection content context
    controller count create data database default delete demo dummy element enter error event
    example factory fake field file filter final form format from function get group handler header
    helper here image index input insert instance item key layer level list load local main manager
    message method model module name number object option output page password path placeholder
    private process product project provider public query read release replace report request
    resource response result sample secret server service session set setting source state status
    storage stream string system table test text time token type update user util value version view
    window with write your"""
