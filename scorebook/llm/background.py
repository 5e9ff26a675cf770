"""Generate synthetic samples for the language classifier's background ("unknown") class.

A softmax assigns all probability to the known languages, whatever the input. No corpus covers every
other language, so an extra class is trained on real excerpts transformed to match none of them.
These keep their spacing and punctuation, so the classifier has to rely on the letters alone.
"""

import random
import string

# The code points of the alphabets from Greek to Thaana, and the scripts from Devanagari to Hangul.
NON_LATIN_SCRIPT_RANGES = (range(0x0380, 0x0780), range(0x0900, 0xD700))
ALPHABET_SIZE = 64
# Below this size, random letters in a known script could form a real word in a known language.
MIN_INFORMATIVE_BYTES = 32


def make_background_sample(excerpt: bytes, chance: random.Random) -> bytes:
    """Return a similar-sized sample made by transliteration, a substitution cipher or noise."""
    text = excerpt.decode(errors="ignore")
    transform = _transliterate
    if len(excerpt) >= MIN_INFORMATIVE_BYTES:
        transform = chance.choice(
            [
                _transliterate,
                _apply_substitution_cipher,
                _apply_substitution_cipher,
                _generate_noise,
            ]
        )
    return transform(text, chance).encode()[: len(excerpt)]


def _transliterate(text: str, chance: random.Random) -> str:
    alphabet = chance.choice(NON_LATIN_SCRIPT_RANGES)
    if chance.random() < 0.7:
        alphabet = alphabet[chance.randrange(len(alphabet)) :][:ALPHABET_SIZE]
    char_map = {
        ord(char): chance.choice(alphabet)
        for char in sorted(set(text))
        if char.isalpha()
    }
    return text.translate(char_map).replace(" ", chance.choice([" ", " ", ""]))


def _apply_substitution_cipher(text: str, chance: random.Random) -> str:
    """Permute the text's own letters together with a-z, so the cipher is not limited to Latin."""
    letters = sorted({*filter(str.islower, text.lower()), *string.ascii_lowercase})
    char_map = dict(zip(letters, chance.sample(letters, len(letters))))
    char_map |= {old.upper(): new.upper() for old, new in char_map.items()}
    return "".join(char_map.get(char, char) for char in text)


def _generate_noise(text: str, chance: random.Random) -> str:
    alphabet = chance.choice(
        [string.ascii_lowercase, string.ascii_letters + string.digits]
    )
    return "".join(
        chance.choices(alphabet, k=chance.choice([1, 1, 2, len(text)]))
    ) * len(text)
