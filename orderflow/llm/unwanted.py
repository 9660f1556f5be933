"""Words in the addresses of sites whose text is not wanted.

Telling words count anywhere in an address.  Words that ordinary pages use in
their paths too count in host names only, or in a path next to a word that
advertises them (``/cheap-pills``).  Host names often run the two together
(``cheappills``), so these compounds are words of their own.
"""

from __future__ import annotations

from orderflow.llm.urls import Rule, word_rule

TELLING = {
    "gambling": "apuesta baccarat betting bettor blackjack bookie bookmaker casino craps freespin gambler gambling"
    " gluecksspiel jackpot keno poker roulette slotmachine sportsbook sportwetten tragamoneda tragaperra videopoker",
    "pharmacy": "adderall alprazolam ambien cialis clonazepam codeine diazepam hydrocodone kamagra levitra lorazepam"
    " modafinil oxycodone percocet phentermine potenzmittel sildenafil tadalafil tramadol valium vardenafil viagra vicodin"
    " xanax zolpidem",
    "sex": "blowjob bukkake camgirl camsex creampie cumshot deepthroat dildo erotik escort fetish gangbang gloryhole hentai"
    " hardcore hooker milf nudist onlyfans porn porno pornstar pornography putas sexcam sexchat sexshop sexvideo shemale"
    " striptease threesome webcamsex xvideo xxx",
    "advertising": "adclick adserver adserving adsense adware clickbait clickbank doorwaypage popunder",
    "tracking": "clicktracker clicktracking trackingpixel webbug",
    "spam": "backlink linkfarm linkwheel phishing spambot spammer spamming warez keygen",
}
"""Words that mark an address wherever they stand, by topic."""

AMBIGUOUS = {
    "gambling": "bet bingo gamble lottery lotto slot spin wager wetten",
    "pharmacy": "drugstore farmacia med painkiller pharma pharmacy pill rx steroid tablet",
    "sex": "adult babe cams erotic erotica naked nude sex sexy stripper",
    "advertising": "ads adv advert advertisement advertiser advertising affiliate banner doubleclick popup promo sponsor",
    "tracking": "analytics beacon pixel telemetry tracker tracking trk",
    "spam": "clickfarm crack cracked payday replica scam spam torrent",
}
"""Words that mark a host name, but not by themselves a path."""

ADVERTISED_BY = ("best", "buy", "cheap", "discount", "free", "live", "online", "top", "win")
"""Words that offer what stands next to them."""

SINGLE = {"ads", "adv", "analytics", "baccarat", "cams", "craps", "putas", "rx", "trk", "wetten", "sportwetten", "xxx"}
"""Words without a plural of their own."""


def inflected(word: str) -> list[str]:
    """The word and its plural."""
    if word in SINGLE or word.endswith("ing"):
        return [word]
    if word.endswith("y") and word[-2] not in "aeiou":
        return [word, word[:-1] + "ies"]
    return [word, word + ("es" if word.endswith(("s", "x", "ch", "sh")) else "s")]


def unwanted_rules() -> list[Rule]:
    """Block rules for all words, their plurals and their compounds."""

    def forms(topics: dict[str, str]) -> list[str]:
        return [form for words in topics.values() for word in words.split() for form in inflected(word)]

    telling, ambiguous = forms(TELLING), forms(AMBIGUOUS)
    joined = [pair for word in telling + ambiguous for offer in ADVERTISED_BY for pair in (offer + word, word + offer)]
    rules = {word: word_rule(word, beside=ADVERTISED_BY) for word in ambiguous}
    rules |= {word: word_rule(word, in_path=True) for word in telling + joined}
    # As the last part of a host, "ad" is a country.
    rules["ad"] = Rule("ad", "block", r"^(?:[^/]*[^a-z0-9/])?ad[.-]", ("ad",), site=False)
    return list(rules.values())
