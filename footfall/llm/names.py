"""Word lists for detecting personal names and generating their surrogates."""

from typing import NamedTuple


class ScriptNames(NamedTuple):
    """Name lists for one Unicode script, each stored as a whitespace-separated string.

    A surrogate family name consists of a stem, zero or more infixes (``links``) and an ending. For languages with
    gendered family names, ``feminine_mark`` is a regex that matches the feminine suffixes.
    """

    women: str
    men: str
    stems: str
    links: str
    endings: str
    feminine_endings: str
    feminine_mark: str


# Common given names (excluding those that are also ordinary words) and family name parts, keyed by Unicode script.
NAMES_BY_SCRIPT = {
    "Latin": ScriptNames(
        women="""Alice Amanda Amelia Ana Anna Barbara Camille Carmen Catherine Charlotte Chloé Claire Elena Elizabeth
            Emily Emma Fatima Giulia Hannah Helen Ingrid Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía
            Margaret Maria María Marie Mary Monika Nancy Olivia Patricia Priya Rachel Sabine Sarah Sophie Susan""",
        men="""Ahmed Alejandro Andreas Andrew Anthony Antonio Brian Carlos Charles Christopher Daniel David Edward
            François George Giovanni Hans Henry Jacques James Javier John José Joseph Juan Jürgen Kevin Klaus Louis Luis
            Marco Matthew Michael Miguel Mohammed Paul Peter Pierre Rahul Richard Robert Stefan Thomas William""",
        stems="Ald Ash Bar Bel Bram Cal Car Dal Dun El Fair Gar Hal Hart Kel Lang Lind Mar Nor Pem Ros Stan Wal Win",
        links="a an den el en er i in ing le ling o ver",
        endings="berg by dale ez field ford ham ini ley mann mont son ton wood",
        feminine_endings="ova ska",
        feminine_mark="[eo]v[aá]|ska|skaya",
    ),
    "Cyrillic": ScriptNames(
        women="Анастасия Анна Дарья Екатерина Елена Ирина Людмила Мария Наталья Оксана Ольга Светлана Татьяна Юлия",
        men="Александр Алексей Андрей Борис Владимир Дмитрий Иван Игорь Максим Михаил Николай Павел Пётр Сергей",
        stems="Бел Бор Вол Гор Дуб Зим Кол Лес Мал Мир Нов Пол Рад Сев Тих Яр",
        links="ак ан ар ат ен ик ил ич ок уш",
        endings="ов ин овский",
        feminine_endings="ова ина овская",
        feminine_mark="[оеё]ва|[иы]на|ая|[ео]вна",
    ),
    "Greek": ScriptNames(
        women="Αγγελική Αικατερίνη Άννα Βασιλική Δήμητρα Ειρήνη Ελένη Μαρία Σοφία Χριστίνα",
        men="Αθανάσιος Βασίλης Γεώργιος Γιάννης Γιώργος Δημήτρης Ιωάννης Κώστας Νίκος Χρήστος",
        stems="Αλεξ Βαρδ Γαλ Δρακ Ζερβ Καλ Λαμπρ Μαυρ Πετρ Σταυρ",
        links="αλ αν αρ ατ ελ ιν ολ ουρ",
        endings="άκης ίδης όπουλος",
        feminine_endings="άκη ίδου οπούλου",
        feminine_mark="ου|[ηήαά]",
    ),
}

# Honorifics that mark the following capitalised word as a name.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Mlle Señor Señora Sr Sra г-н г-жа κύριος κυρία"
