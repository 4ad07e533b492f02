"""Lists of known values in which a span of possible personal data is looked up itself."""

from __future__ import annotations

import hashlib
import re


def _codes(text: str) -> frozenset[str]:
    """Codes from a list such as ``7 30-34``, ends included."""
    ends = [part.partition("-") for part in text.split()]
    return frozenset(str(n) for low, _, high in ends for n in range(int(low), int(high or low) + 1))


MAIL_HOSTS = frozenset(("aol.com gmail.com gmx.de gmx.net googlemail.com hotmail.com icloud.com live.com mail.com mail.ru me.com msn.com "
                        "orange.fr outlook.com proton.me protonmail.com t-online.de web.de yahoo.com yahoo.de yahoo.es yahoo.fr").split())
# Addresses that belong to no person: this host, broadcast, and public name servers.
SHARED_IPS = frozenset("0.0.0.0 127.0.0.1 255.255.255.255 1.1.1.1 8.8.4.4 8.8.8.8 9.9.9.9".split())
CARD_ISSUERS = _codes("4 35 50-69 2221-2720")
CALLING_CODES = _codes("1 7 20 27 30-34 36 39-41 43-49 51-58 60-66 81 82 84 86 90-95 98 211-213 216 218 220-258 260-269 290 291 297-299 "
                       "350-359 370-378 380-383 385-387 389 420 421 423 500-509 590-599 670 672-683 685-692 850 852 853 855 856 880 886 "
                       "960-968 970-977 992-996 998")
# Area codes in use in the North American numbering plan, and its free lines.
AREA_CODES = _codes("201-210 212-220 223-229 231 234 236 239 240 242 246 248-254 256 260 262-264 267-270 272 274 276 279 281 284 289 "
                    "301-310 312-321 323 325-327 329-332 334 336 337 339-341 343 345-347 350-354 360 361 363-365 367-369 380 382 385-387 "
                    "401-410 412-419 423-425 428 430-432 434 435 437 438 440-443 445 447 448 450 458 463 464 468-470 472-475 478-480 484 "
                    "501-510 512-520 530 531 534 539-541 548 551 557 559 561-564 567 570-575 579-582 585-587 "
                    "601-610 612-620 623 624 626 628-631 636 639-641 645-647 649-651 656-662 664 667 669-672 678 680-684 686 689 "
                    "701-709 712-721 724-728 730-732 734 737 740 742 743 747 753 754 757 758 760 762 763 765 767 769-775 778-782 784-787 "
                    "800-810 812-820 825 826 828 830-833 835 838-840 843-845 847-850 854-860 862-870 872 873 876-879 888 "
                    "901-910 912-920 925 928-931 934 936-943 945 947-949 951 952 954 956 959 970-973 975 978-980 983-986 989")
# How keys of large services begin, and digests of nothing, which look like keys.
KEY_STARTS = ("AKIA", "ASIA", "AIza", "eyJhbGci")
EMPTY_DIGESTS = frozenset(hashlib.new(name, b"").hexdigest() for name in ("md5", "sha1", "sha256"))


def _starts(digits: str, codes: frozenset[str]) -> bool:
    return any(digits[:n] in codes for n in range(1, 5))


def listed(kind: str, span: str) -> bool | None:
    """Whether the lists know ``span`` as personal data (True) or as a value of no one's (False); None if they don't know it."""
    digits = re.sub("[^0-9]", "", span)
    if kind == "ip":
        return False if span in SHARED_IPS else None
    if kind == "secret" and span in EMPTY_DIGESTS:
        return False
    known = {
        "email": lambda: span.rpartition("@")[2].lower() in MAIL_HOSTS,
        "card": lambda: _starts(digits, CARD_ISSUERS),
        "phone": lambda: _starts(digits, CALLING_CODES) if span.startswith("+") else digits[:3] in AREA_CODES,
        "secret": lambda: span.startswith(KEY_STARTS),
    }
    return True if known[kind]() else None
