"""Reference codes for the ratings data and word lists for the text jobs."""

GENDERS = ("M", "F")

# An age code is the lower bound of an age range; 1 stands for "under 18".
AGE_CODES = (1, 18, 25, 35, 45, 50, 56)
UNDER_18_AGE_CODE = 1

OCCUPATION_CODES = range(21)
# Other, homemaker, K-12 student, retired and unemployed. College students (4) count as employed.
NOT_EMPLOYED_CODES = (0, 9, 10, 13, 19)

MIN_RATING = 1
MAX_RATING = 5

# Expected movie genre names.
GENRES = (
    "Action",
    "Adventure",
    "Animation",
    "Children's",
    "Comedy",
    "Crime",
    "Documentary",
    "Drama",
    "Fantasy",
    "Film-Noir",
    "Horror",
    "Musical",
    "Mystery",
    "Romance",
    "Sci-Fi",
    "Thriller",
    "War",
    "Western",
)

# Correlation study defaults: artists, homemakers, K-12 students, programmers and scientists against five genres.
STUDY_OCCUPATIONS = (2, 9, 10, 12, 15)
STUDY_GENRES = ("Children's", "Documentary", "Film-Noir", "Horror", "Sci-Fi")

# Occupation and genre for the single-pair trial correlation: programmers and Fantasy.
TRIAL_OCCUPATION = 12
TRIAL_GENRE = "Fantasy"

# English conjunctions, articles and prepositions counted in the stop word ratio.
STOP_WORDS = ("and", "or", "the", "a", "an", "at", "on", "in")

# Letters that the letter-replacement job substitutes into words.
REPLACEMENT_LETTERS = "aei"
